"""Views of a table's history built from its snapshot and change log."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.envelope import (
    OP_DELETE,
    OP_INSERT,
    OP_UPDATE_AFTER,
    OP_UPDATE_BEFORE,
    OPERATION,
    SEQVAL,
    START_LSN,
    payload_columns,
)
from tidemark.functions.positions import ZERO_POSITION, canonical_position
from tidemark.operators.changes import (
    conform_types,
    drop_before_images,
    drop_end_lsn,
    hex_encode_binary,
    rename_cdc_columns,
    snapshot_as_changes,
)
from tidemark.operators.merge import current_state, latest_per_key, operation_column, position_columns, q

_SLICE = "__tidemark_slice"
_NEXT = "__tidemark_next"
_LATER = "__tidemark_later"


def clean_without_time(raw: DataFrame) -> DataFrame:
    """Cleaned envelope and hex binaries, without a load time."""
    return conform_types(hex_encode_binary(rename_cdc_columns(raw)))


def state_as_of_position(
    snapshot: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    position: str,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """A table as it stood at a log position.

    The snapshot counts as inserts at position zero; every change (before-images
    excluded) up to and including ``position`` is applied, the newest per key
    winning and a winning delete removing the key. The range filter is pushed
    into the scan of the raw change table.
    """
    from tidemark.sources.scans import change_range_scan

    feed = snapshot_as_changes(snapshot).unionByName(change_range_scan(changes, ZERO_POSITION, position))
    return current_state(clean_without_time(feed), keys, tie_break)


def net_changes(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One net change per key over a cleaned change range.

    The operation is 1 if the key's last change deletes it, 2 if its first
    change inserts it, else 4; keys inserted and then deleted inside the range
    are left out. Values are the last change's. The first operation is a
    ``min_by`` aggregate, the last change a ``row_number`` window; both reduce
    each key before the shuffle, so a hot key is cheap.
    """
    key_cols = [q(k) for k in keys]
    first = changes.groupBy(*key_cols).agg(
        F.min_by(q(OPERATION), F.struct(q(START_LSN), q(SEQVAL))).alias("__first_op")
    )
    last = latest_per_key(changes, keys)
    joined = last.join(first, list(keys), "inner")
    first_op, last_op = F.col("__first_op"), q(OPERATION)
    kept = joined.where(~((first_op == OP_INSERT) & (last_op == OP_DELETE)))
    net_op = (
        F.when(last_op == OP_DELETE, F.lit(OP_DELETE))
        .when(first_op == OP_INSERT, F.lit(OP_INSERT))
        .otherwise(F.lit(OP_UPDATE_AFTER))
        .cast("bigint")
    )
    return kept.withColumn(OPERATION, net_op).drop("__first_op")


def position_slice(bounds: Sequence[str]) -> Column:
    """The number of the range a cleaned change falls in; each of the ascending ``bounds`` ends one, inclusive."""
    if not bounds:
        return F.lit(0)
    return F.size(F.filter(F.array(*map(F.lit, bounds)), lambda bound: bound < q(START_LSN)))


def value_changes(changes: DataFrame, keys: Sequence[str], time: str) -> DataFrame:
    """Every value that an update altered: one row for each update and column, with the old and the new value as text.

    An update is a before-image and an after-image with equal key, position and
    sequence value; replays count once, and an image without its partner gives
    nothing. Columns: ``keys``, ``cdc_start_lsn``, ``cdc_seqval``,
    ``column_name``, ``old_value``, ``new_value`` and ``changed_at``, the
    after-image's column ``time``. Decimals keep their places,
    timestamps have six decimals, binary values are lower-case hex; NULL stays
    NULL and differs from any value.
    """
    lsn, seq, op = *position_columns(changes), operation_column(changes)

    def text(field: T.StructField) -> Column:
        if isinstance(field.dataType, T.BinaryType):
            return F.lower(F.hex(q(field.name)))
        if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
            return F.date_format(q(field.name), "yyyy-MM-dd HH:mm:ss.SSSSSS")
        return q(field.name).cast("string")

    payload = [f for f in changes.schema.fields if f.name in payload_columns(changes.columns)]
    values = F.array(*map(text, payload))
    image = lambda code: F.max(F.when(q(op) == code, values))
    identity = [*[q(k) for k in keys], F.lower(F.hex(q(lsn))).alias(START_LSN), F.lower(F.hex(q(seq))).alias(SEQVAL)]
    updates = changes.where(q(op).isin(OP_UPDATE_BEFORE, OP_UPDATE_AFTER)).groupBy(*identity)
    changed_at = F.max(F.when(q(op) == OP_UPDATE_AFTER, q(time))).alias("changed_at")
    both = updates.agg(image(OP_UPDATE_BEFORE).alias("old"), image(OP_UPDATE_AFTER).alias("new"), changed_at).where("old is not null and new is not null")
    names = F.array(*[F.lit(f.name) for f in payload])
    each = both.select(*keys, START_LSN, SEQVAL, "changed_at", F.explode(F.arrays_zip(names.alias("name"), "old", "new")).alias("value"))
    altered = each.where(~F.col("value.old").eqNullSafe(F.col("value.new")))
    return altered.select(*keys, START_LSN, SEQVAL, F.col("value.name").alias("column_name"), F.col("value.old").alias("old_value"), F.col("value.new").alias("new_value"), "changed_at")


def version_history(snapshot: DataFrame, changes: DataFrame, keys: Sequence[str], bounds: Sequence[str] = ()) -> DataFrame:
    """Every version of every row, with the positions from which and up to which it held.

    The snapshot counts as inserts at position zero. A transaction's last change
    of a key makes one version, from its position (``valid_from``) up to that of
    the key's next change (``valid_to``, exclusive; NULL if none follows). Deletes
    end a version and start none.

    A key's changes are put in order within ranges of positions that end at
    ``bounds``, so that several tasks share a key that changes all the time. The
    ranges are then linked by their first positions, one row per key and range.
    """
    feed = snapshot_as_changes(snapshot).unionByName(drop_end_lsn(drop_before_images(changes)))
    feed = clean_without_time(feed).withColumn(_SLICE, position_slice(bounds))
    key_cols, place = [q(k) for k in keys], [*keys, _SLICE]
    firsts = feed.groupBy(*key_cols, _SLICE).agg(F.min(START_LSN).alias(_LATER))
    later = firsts.withColumn(_LATER, F.lead(_LATER).over(Window.partitionBy(*key_cols).orderBy(_SLICE)))
    in_order = Window.partitionBy(*key_cols, _SLICE).orderBy(START_LSN, SEQVAL)
    ordered = feed.withColumn(_NEXT, F.lead(START_LSN).over(in_order))
    last_of_transaction = ordered.where(~F.col(_NEXT).eqNullSafe(F.col(START_LSN)) & ~q(OPERATION).eqNullSafe(OP_DELETE))
    versions = last_of_transaction.join(later, place, "left")
    payload = [q(c) for c in snapshot.columns]
    return versions.select(*payload, q(START_LSN).alias("valid_from"), F.coalesce(_NEXT, _LATER).alias("valid_to"))


def sync_day_ends(checkpoints: DataFrame, table_id: str) -> dict[date, str]:
    """The greatest position that a table's checkpoints of each day record; one entry per day with a readable one."""
    readable = checkpoints.where(F.col("table_id") == table_id).select(
        F.to_date("written_at").alias("day"), canonical_position("last_lsn").alias("end"))
    return {r["day"]: r["end"] for r in readable.dropna().groupBy("day").agg(F.max("end").alias("end")).collect()}


def net_changes_by_day(changes: DataFrame, keys: Sequence[str], day_ends: Mapping[date, str]) -> DataFrame:
    """Keys inserted, updated and deleted overall per sync date, zeros included.

    A date covers the changes above all earlier dates' ends, up to its own. A
    key counts once per date, as in :func:`net_changes`. Each key is reduced to
    its first and last operation before the shuffle.
    """
    days = sorted(day_ends)
    bounds = list(accumulate((day_ends[d] for d in days), max))
    order = F.struct(START_LSN, SEQVAL)
    per_key = changes.groupBy(position_slice(bounds).alias(_SLICE), *[q(k) for k in keys]).agg(
        F.min_by(OPERATION, order).alias("first_op"), F.max_by(OPERATION, order).alias("last_op"))
    inserted, deleted = F.col("first_op") == OP_INSERT, F.col("last_op") == OP_DELETE
    counts = per_key.groupBy(_SLICE).agg(
        F.count_if(inserted & ~deleted).alias("inserts"),
        F.count_if(~inserted & ~deleted).alias("updates"),
        F.count_if(~inserted & deleted).alias("deletes"),
    )
    dates = changes.sparkSession.createDataFrame(list(enumerate(days)), f"{_SLICE} int, sync_date date")
    return dates.join(counts, _SLICE, "left").drop(_SLICE).fillna(0)
