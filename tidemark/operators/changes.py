"""Row-level clean-up of snapshots and change ranges before they are staged.

Every function is a ``DataFrame -> DataFrame`` projection or filter made of
built-in expressions, so it stays inside whole-stage codegen and never needs a
shuffle. Filters on raw positions are applied before hex encoding so that they
reach the Parquet scan.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.envelope import (
    CLEAN_PREFIX,
    ENVELOPE_FIELDS,
    OP_DELETE,
    OP_INSERT,
    OP_UPDATE_BEFORE,
    OPERATION,
    RAW_PREFIXES,
    SYNC_TIME,
    envelope_field,
)
from tidemark.functions.positions import POSITION_BYTES, hex_text

# Envelope columns whose cleaned type is text.
_TEXT_ENVELOPE = {CLEAN_PREFIX + f for f in ("start_lsn", "end_lsn", "seqval", "update_mask")}


class SyncTimeClashError(ValueError):
    """The input already has a column named like the load-time column."""


def run_time_literal(run_time: datetime | date | str) -> Column:
    """A run time as a time-zone-free timestamp literal, independent of the session zone."""
    if isinstance(run_time, datetime):
        text = run_time.replace(tzinfo=None).isoformat(sep=" ")
    elif isinstance(run_time, date):
        text = run_time.isoformat() + " 00:00:00"
    else:
        text = run_time
    return F.lit(text).cast(T.TimestampNTZType())


def snapshot_as_changes(snapshot: DataFrame, prefix: str = "ct_") -> DataFrame:
    """Tag every snapshot row as an insert at position zero.

    The snapshot then has the raw shape of a change range, so the initial load
    runs through the same clean-up and merge as later changes. The mask is one
    zero byte, as the source's snapshot query writes it.
    """
    zeros = F.lit(bytearray(POSITION_BYTES))
    return snapshot.withColumns(
        {
            prefix + "start_lsn": zeros,
            prefix + "seqval": zeros,
            prefix + "operation": F.lit(OP_INSERT).cast(T.IntegerType()),
            prefix + "update_mask": F.lit(bytearray(1)),
        }
    )


def rename_cdc_columns(df: DataFrame) -> DataFrame:
    """Give the raw envelope columns the ``cdc_`` prefix; other names are kept as they are."""
    mapping = {}
    for name in df.columns:
        for prefix in RAW_PREFIXES:
            if name.startswith(prefix) and name[len(prefix):] in ENVELOPE_FIELDS:
                mapping[name] = CLEAN_PREFIX + name[len(prefix):]
    return df.withColumnsRenamed(mapping) if mapping else df


def hex_encode_binary(df: DataFrame) -> DataFrame:
    """Turn every top-level binary column into lower-case hex text.

    Which columns change is read from the schema, never from the data, so a
    leading NULL cannot leave a column unencoded. NULL stays NULL and an empty
    value becomes the empty string.
    """
    binary = {f.name: hex_text(F.col(_quote(f.name))) for f in df.schema.fields
              if isinstance(f.dataType, T.BinaryType)}
    return df.withColumns(binary) if binary else df


def stamp_sync_time(df: DataFrame, run_time: datetime | date | str) -> DataFrame:
    """Add the run's load time, one value for the whole run, as ``timestamp_ntz``.

    A source column already named ``sync_time`` (in any case) is an error rather
    than being silently replaced.
    """
    clash = [c for c in df.columns if c.lower() == SYNC_TIME]
    if clash:
        raise SyncTimeClashError(f"input already has a column {clash[0]!r}")
    return df.withColumn(SYNC_TIME, run_time_literal(run_time))


def conform_types(df: DataFrame) -> DataFrame:
    """Pin the cleaned envelope types and make every timestamp time-zone free.

    Positions, sequence values and masks become text, the operation a 64-bit
    integer, and ``timestamp`` columns ``timestamp_ntz``. Decimals, integers and
    nested payload keep their source types, so one schema holds for the whole run.
    """
    casts: dict[str, Column] = {}
    for f in df.schema.fields:
        col = F.col(_quote(f.name))
        if f.name in _TEXT_ENVELOPE and not isinstance(f.dataType, T.StringType):
            casts[f.name] = hex_text(col) if isinstance(f.dataType, T.BinaryType) else col.cast("string")
        elif f.name == OPERATION and not isinstance(f.dataType, T.LongType):
            casts[f.name] = col.cast(T.LongType())
        elif isinstance(f.dataType, T.TimestampType):
            casts[f.name] = col.cast(T.TimestampNTZType())
    return df.withColumns(casts) if casts else df


def drop_before_images(changes: DataFrame) -> DataFrame:
    """Remove before-images of updates (operation 3); a NULL operation stays."""
    op = _operation(changes)
    return changes.where(~F.col(op).eqNullSafe(OP_UPDATE_BEFORE))


def drop_deletes(changes: DataFrame) -> DataFrame:
    """Keep the rows whose operation is known and not a delete."""
    op = _operation(changes)
    return changes.where(F.col(op) != OP_DELETE)


def drop_replayed_rows(changes: DataFrame) -> DataFrame:
    """Collapse rows delivered more than once to one row each, NULL equal to NULL.

    All columns are compared, so two different rows are never merged whatever
    their envelope says. Spark plans this as a hash aggregate with a partial
    aggregation before the shuffle.
    """
    return changes.distinct()


def drop_end_lsn(changes: DataFrame) -> DataFrame:
    drop = [c for c in changes.columns if envelope_field(c) == "end_lsn"]
    return changes.drop(*drop) if drop else changes


def clean_changes(changes: DataFrame, run_time: datetime | date | str) -> DataFrame:
    """Rename the envelope, hex-encode binaries, stamp the run time and pin types.

    The input is a raw change range or a snapshot shaped by
    :func:`snapshot_as_changes`. Row count and payload values are unchanged.
    """
    return conform_types(stamp_sync_time(hex_encode_binary(rename_cdc_columns(changes)), run_time))


def _operation(df: DataFrame) -> str:
    for c in df.columns:
        if envelope_field(c) == "operation":
            return c
    raise ValueError("no operation column in " + ", ".join(df.columns))


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
