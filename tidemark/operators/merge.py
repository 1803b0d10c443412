"""Newest change per key and the merge of a change batch into a replica.

For replica ``T``, batch ``C`` and key ``K``::

    latest = the row of C per K with the greatest (cdc_start_lsn, cdc_seqval)
    T'     = (T ANTI JOIN latest ON K)  UNION ALL  (latest WHERE cdc_operation != 1)

``latest`` is a ``row_number`` window filtered to rank 1, which Catalyst plans
with a partial ``WindowGroupLimit`` before the shuffle: every map task sends at
most one row per key, so a key that holds a third of the batch costs no more
shuffle than any other. The anti join's right side is one row per changed key;
Spark broadcasts it only when its measured size is under the broadcast
threshold and otherwise shuffles both sides, so the replica is read once and
never collected.

Batch semantics: the replica's own positions are not compared (an older batch overwrites a newer row), deletes
leave no tombstone, a NULL operation that wins matches nothing, and NULL keys
never match. :func:`apply_newer_changes` is the position-aware variant for
streams, where batches may arrive out of log order.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.envelope import (
    OP_DELETE,
    OPERATION,
    SEQVAL,
    START_LSN,
    SYNC_DATE,
    SYNC_TIME,
)

_RANK = "__tidemark_rank"
_MATCHED = "__tidemark_matched"
_NEW = "__tidemark_new_"
_OLD = "__tidemark_old_"


class SchemaDriftError(ValueError):
    """A change batch has a column its replica lacks."""


def q(name: str) -> Column:
    """A column by its exact name, whatever characters the name holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def position_columns(df: DataFrame) -> tuple[str, str]:
    """The (position, sequence) columns of a clean or raw change frame."""
    for lsn, seq in ((START_LSN, SEQVAL), ("ct_start_lsn", "ct_seqval"), ("__$start_lsn", "__$seqval")):
        if lsn in df.columns and seq in df.columns:
            return lsn, seq
    raise ValueError("no position columns in " + ", ".join(df.columns))


def operation_column(df: DataFrame) -> str:
    for op in (OPERATION, "ct_operation", "__$operation"):
        if op in df.columns:
            return op
    raise ValueError("no operation column in " + ", ".join(df.columns))


def latest_per_key(
    changes: DataFrame,
    keys: Sequence[str],
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Keep the newest change of every key, deletes included.

    Order is position, then sequence value, both descending, then the optional
    ``tie_break`` columns descending (used for snapshot rows, which all share
    position zero). Rows that still tie are exact copies, so any of them is the
    same row. NULL keys form one group, as in the source's dedup.
    """
    lsn, seq = position_columns(changes)
    order = [q(lsn).desc(), q(seq).desc()] + [q(c).desc() for c in tie_break]
    window = Window.partitionBy(*[q(k) for k in keys]).orderBy(*order)
    return changes.withColumn(_RANK, F.row_number().over(window)).where(F.col(_RANK) == 1).drop(_RANK)


def current_state(changes: DataFrame, keys: Sequence[str], tie_break: Sequence[str] = ()) -> DataFrame:
    """Collapse a feed into its live rows: newest change per key, minus winning deletes.

    Deletes are removed only after the winner is chosen, so an older insert of a
    deleted key never comes back. A winner with a NULL operation is dropped too.
    """
    op = operation_column(changes)
    return latest_per_key(changes, keys, tie_break).where(q(op) != OP_DELETE)


def merge_delete(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Remove target rows whose newest change is a delete; nothing else changes."""
    op = operation_column(changes)
    deletes = latest_per_key(changes, keys).where(q(op) == OP_DELETE).select(*[q(k) for k in keys])
    return target.join(deletes, list(keys), "left_anti")


def merge_update(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Overwrite matched target rows with their newest non-delete change.

    Every non-key column of the batch is taken, NULLs included; target columns
    the batch lacks keep their values. No row is added or removed.
    """
    _check_drift(target, changes)
    body, derived = _split_derived(target)
    op = operation_column(changes)
    upserts = latest_per_key(changes, keys).where(q(op) != OP_DELETE)
    updated = _overlay(body, upserts, keys, drop_deleted=False)
    return _restore_derived(updated, derived)


def merge_insert(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the newest non-delete change of every key the target lacks.

    An update to an unknown key is inserted too; an unmatched delete adds
    nothing. Target columns the batch lacks are NULL in new rows.
    """
    _check_drift(target, changes)
    body, derived = _split_derived(target)
    op = operation_column(changes)
    upserts = latest_per_key(changes, keys).where(q(op) != OP_DELETE)
    # one join reads each input once: matched and unmatched target rows stay, unmatched changes are new
    held, new = F.struct("*").alias(_OLD), F.struct("*").alias(_NEW)
    same = reduce(Column.__and__, [F.col(_OLD)[k] == F.col(_NEW)[k] for k in keys])
    joined = body.select(held).join(upserts.select(new), same, "full_outer")
    columns = [F.when(F.col(_OLD).isNotNull(), F.col(_OLD)[f.name]).otherwise(F.col(_NEW)[f.name] if f.name in changes.columns else F.lit(None).cast(f.dataType)).alias(f.name)
               for f in body.schema.fields]
    return _restore_derived(joined.select(*columns), derived)


def apply_changes(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge one change batch into a replica: newest change per key, then
    delete, update or insert.

    The batch may lack replica columns: updates then keep the old values and
    inserts get NULL. A batch column the replica lacks raises
    :class:`SchemaDriftError` before anything is computed. A ``sync_date``
    column on the target is re-derived from ``sync_time``.
    """
    op = operation_column(changes)
    return merge_latest(target, latest_per_key(changes, keys).where(q(op).isNotNull()), keys)


def merge_latest(target: DataFrame, latest: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge changes that are already one per key with a known operation (see :func:`apply_changes`)."""
    _check_drift(target, latest)
    body, derived = _split_derived(target)
    op = operation_column(latest)
    missing = [c for c in body.columns if c not in latest.columns]
    if not missing:
        kept = body.join(latest.select(*[q(k) for k in keys]), list(keys), "left_anti")
        upserts = latest.where(q(op) != OP_DELETE).select(*[q(c) for c in body.columns])
        merged = kept.unionByName(upserts)
    else:
        updated = _overlay(body, latest, keys, drop_deleted=True)
        merged = updated.unionByName(_new_rows(body, latest.where(q(op) != OP_DELETE), keys))
    return _restore_derived(merged, derived)


def newer_changes(
    target: DataFrame,
    tombstones: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    """The newest change per key of a batch, kept only if it is newer than what
    the replica already reflects: the key's row position, or its tombstone's.

    ``tombstones`` holds ``keys`` plus the position of each deleted key. Only
    the replica rows of keys in the batch are compared: the replica side is
    semi-joined with the batch's keys first.
    """
    lsn, seq = position_columns(changes)
    op = operation_column(changes)
    key_cols = [q(k) for k in keys]
    decided = latest_per_key(changes, keys).where(q(op).isNotNull())
    known = (
        target.select(*key_cols, q(START_LSN).alias(_OLD + "lsn"), q(SEQVAL).alias(_OLD + "seq"))
        .unionByName(tombstones.select(*key_cols, q(START_LSN).alias(_OLD + "lsn"), q(SEQVAL).alias(_OLD + "seq")))
        .join(decided.select(*key_cols), list(keys), "left_semi")
    )
    known = latest_per_key_by(known, keys, _OLD + "lsn", _OLD + "seq")
    compared = decided.join(known, list(keys), "left")
    old_lsn, old_seq = F.col(_OLD + "lsn"), F.col(_OLD + "seq")
    newer = old_lsn.isNull() | (q(lsn) > old_lsn) | ((q(lsn) == old_lsn) & (q(seq) > old_seq))
    return compared.where(newer).drop(_OLD + "lsn", _OLD + "seq")


def deleted_positions(latest: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Tombstones of a batch (one change per key): its deleted keys with the position of each delete."""
    return latest.where(q(operation_column(latest)) == OP_DELETE).select(*[q(c) for c in [*keys, START_LSN, SEQVAL]])


def next_tombstones(tombstones: DataFrame, fresh: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Tombstones after applying ``fresh`` (one change per key): deleted keys with their position."""
    kept = tombstones.join(fresh.select(*[q(k) for k in keys]), list(keys), "left_anti")
    return kept.unionByName(deleted_positions(fresh, keys))


def apply_newer_changes(
    target: DataFrame,
    tombstones: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Merge a batch, applying a key's change only if it is newer than what the
    replica already reflects; a late row, or a batch delivered twice, then
    changes nothing. Returns the new replica and the new tombstones.
    """
    fresh = newer_changes(target, tombstones, changes, keys)
    return merge_latest(target, fresh, keys), next_tombstones(tombstones, fresh, keys)


def latest_per_key_by(df: DataFrame, keys: Sequence[str], lsn: str, seq: str) -> DataFrame:
    window = Window.partitionBy(*[q(k) for k in keys]).orderBy(q(lsn).desc(), q(seq).desc())
    return df.withColumn(_RANK, F.row_number().over(window)).where(F.col(_RANK) == 1).drop(_RANK)


def with_sync_date(df: DataFrame) -> DataFrame:
    """Add ``sync_date``, the date of ``sync_time``, the replica's partition column."""
    return df.withColumn(SYNC_DATE, F.to_date(q(SYNC_TIME)))


def _check_drift(target: DataFrame, changes: DataFrame) -> None:
    extra = [c for c in changes.columns if c not in target.columns]
    if extra:
        raise SchemaDriftError("change batch has columns the replica lacks: " + ", ".join(extra))


def _split_derived(target: DataFrame) -> tuple[DataFrame, bool]:
    if SYNC_DATE in target.columns:
        return target.drop(SYNC_DATE), True
    return target, False


def _restore_derived(df: DataFrame, derived: bool) -> DataFrame:
    return with_sync_date(df) if derived else df


def _overlay(body: DataFrame, batch: DataFrame, keys: Sequence[str], drop_deleted: bool) -> DataFrame:
    """Replace matched rows' batch columns; keep the rest. Optionally drop rows whose winner deletes."""
    op = operation_column(batch)
    shared = [c for c in body.columns if c in batch.columns and c not in keys]
    incoming = batch.select(
        *[q(k) for k in keys],
        F.lit(True).alias(_MATCHED),
        *[q(c).alias(_NEW + c) for c in shared],
    )
    joined = body.join(incoming, list(keys), "left")
    matched = F.col(_MATCHED).isNotNull()
    if drop_deleted:
        joined = joined.where(~(matched & (F.col(_NEW + op) == OP_DELETE)))
    columns = []
    for c in body.columns:
        if c in shared:
            columns.append(F.when(matched, F.col(_NEW + c)).otherwise(q(c)).alias(c))
        else:
            columns.append(q(c))
    return joined.select(*columns)


def _new_rows(body: DataFrame, upserts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``upserts`` whose key the target lacks, in the target's columns.

    The target's keys are first semi-joined with the batch's keys, so the
    replica is never shuffled whole for the insert check.
    """
    key_cols = [q(k) for k in keys]
    present = body.select(*key_cols).join(upserts.select(*key_cols), list(keys), "left_semi")
    new = upserts.join(present, list(keys), "left_anti")
    types = {f.name: f.dataType for f in body.schema.fields}
    return new.select(
        *[q(c) if c in upserts.columns else F.lit(None).cast(types[c]).alias(c) for c in body.columns]
    )

