"""Snapshot and change-range reads, and the log bounds of change tables.

Range filters compare the raw binary position with binary literals, which
Spark compares as unsigned bytes and pushes into the Parquet scan, so row
groups outside the range are skipped. Watermarks are plain ``min``/``max``
aggregates: each task reduces its split to one value before anything moves.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.envelope import OP_UPDATE_BEFORE, envelope_field
from tidemark.functions.positions import (
    HEX_POSITION_PATTERN,
    POSITION_BYTES,
    ZERO_POSITION,
    hex_text,
    position_bytes,
    require_position,
)
from tidemark.operators.changes import drop_end_lsn
from tidemark.sources.catalog import TableNotFoundError


def snapshot_scan(catalog, source_table: str) -> DataFrame:
    """Every row and column of a source table, types as stored.

    Files are split by ``spark.sql.files.maxPartitionBytes``; a JDBC catalog
    reads in parallel pieces over its partition column. Nothing is filtered or
    converted.
    """
    return catalog.snapshot(source_table)


def raw_column(df: DataFrame, field: str) -> str:
    for c in df.columns:
        if envelope_field(c) == field:
            return c
    raise ValueError(f"no {field} column in " + ", ".join(df.columns))


def change_range_scan(changes: DataFrame, lo: str, hi: str, unplaced: bool = False) -> DataFrame:
    """Changes with ``lo <= start_lsn <= hi``, as the source's change function returns them.

    Both ends are inclusive. Before-images of updates are left out and the end
    position is not returned; replayed rows are kept as stored. ``lo`` and
    ``hi`` are validated 20-digit hex positions.

    A malformed position counts where it sorts. With ``unplaced``, malformed
    positions that no range up to ``hi`` could hold come too: missing ones, and
    those that sort before position zero or after ``hi``.
    """
    lsn = raw_column(changes, "start_lsn")
    op = raw_column(changes, "operation")
    lo_b, hi_b = position_bytes(lo), position_bytes(hi)
    c = F.col(lsn)
    if isinstance(changes.schema[lsn].dataType, T.BinaryType):
        low, high, zero = (F.lit(bytearray(p)) for p in (lo_b, hi_b, position_bytes(ZERO_POSITION)))
        sound = F.octet_length(c) == POSITION_BYTES
    else:
        low, high, zero = (F.lit(require_position(p)) for p in (lo, hi, ZERO_POSITION))
        c, sound = F.lower(c), c.rlike(HEX_POSITION_PATTERN)
    in_range = c.between(low, high)
    if unplaced:
        # the first filter alone reaches the scan, which then skips all older row groups
        changes = changes.where(in_range | c.isNull() | (c < zero) | (c > high))
        in_range = F.coalesce(in_range | ~sound, F.lit(True))
    ranged = changes.where(in_range & ~F.col(op).eqNullSafe(OP_UPDATE_BEFORE))
    return drop_end_lsn(ranged)


def change_function_query(source_table: str, lo: str, hi: str) -> str:
    """The SQL that reads ``[lo, hi]`` from a table's change function, before-images left out.

    Positions are validated and written as binary literals; the capture
    instance name must be a plain identifier, since it is part of the
    function's name.
    """
    from tidemark.sources.catalog import capture_instance

    lo_hex, hi_hex = require_position(lo), require_position(hi)
    instance = capture_instance(source_table)
    return (
        f"SELECT * FROM cdc.fn_cdc_get_all_changes_{instance}"
        f"(CONVERT(BINARY(10), '0x{lo_hex}', 1), CONVERT(BINARY(10), '0x{hi_hex}', 1), N'all')"
    )


def range_pieces(lo: str, hi: str, borders: Iterable[str]) -> list[tuple[str, str]]:
    """Consecutive ranges, both ends inclusive, that cover ``[lo, hi]`` without overlap and end at the borders."""
    starts = [lo]
    ends = [b for b in sorted(set(map(require_position, borders))) if lo <= b < hi]
    starts += [format(int(b, 16) + 1, f"0{2 * POSITION_BYTES}x") for b in ends]
    return list(zip(starts, [*ends, hi], strict=True))


def jdbc_change_range(catalog, source_table: str, lo: str, hi: str) -> DataFrame:
    """A change range read from the database's own change function, in pieces with similar numbers of changes.

    Most changes may lie in a small part of the range, so the database counts
    them: it names the position of every so many-th change. Positions are
    validated before they are written into the query, since Spark's JDBC source
    takes no bind parameters. Each piece is a task that asks the function for
    its own part.
    """
    from tidemark.sources.catalog import capture_instance, quote_ident

    lo, hi = require_position(lo), require_position(hi)
    position = quote_ident("__$start_lsn")
    log = quote_ident("cdc") + "." + quote_ident(capture_instance(source_table) + "_CT")
    within = f"(SELECT {position} FROM {log} WHERE {position} BETWEEN 0x{lo} AND 0x{hi}) AS changes"
    borders = [bytes(row[0]).hex() for row in catalog.borders(within, [position])]
    parts = []
    for low, high in range_pieces(lo, hi, borders):
        query = change_function_query(source_table, low, high)
        parts.append(catalog.query(query))
    return reduce(DataFrame.unionAll, parts)


def _well_formed(changes: DataFrame) -> tuple[DataFrame, F.Column, bool]:
    """Rows whose start position is well formed, that position, and whether it is binary.

    A malformed position (wrong length, not hex) would sort outside the log's
    range and corrupt its bounds, so bounds ignore it.
    """
    lsn = raw_column(changes, "start_lsn")
    c = F.col(lsn)
    if isinstance(changes.schema[lsn].dataType, T.BinaryType):
        return changes.where(F.octet_length(c) == POSITION_BYTES), c, True
    return changes.where(c.rlike(HEX_POSITION_PATTERN)), F.lower(c), False


def position_bound(changes: DataFrame, agg: str) -> DataFrame:
    """One row: the least or greatest well-formed start position of a change table, as hex."""
    rows, c, binary = _well_formed(changes)
    value = (F.max if agg == "max" else F.min)(c)
    return rows.agg((hex_text(value) if binary else value).alias("lsn"))


def table_bounds(changes: DataFrame) -> tuple[str | None, str | None]:
    """The (low, high) well-formed start positions of one change table, collected to the driver."""
    rows, c, binary = _well_formed(changes)
    wrap = hex_text if binary else (lambda x: x)
    row = rows.agg(wrap(F.min(c)).alias("lo"), wrap(F.max(c)).alias("hi")).first()
    return (row["lo"], row["hi"]) if row else (None, None)


def newest_position(changes: DataFrame, since: str) -> str | None:
    """The newest well-formed position of a change table that isn't older than ``since``, or None."""
    rows, c, binary = _well_formed(changes)
    least = F.lit(bytearray(position_bytes(since))) if binary else F.lit(require_position(since))
    newest = F.max(c)
    return rows.where(c >= least).agg(hex_text(newest) if binary else newest).first()[0]


def low_watermark(spark: SparkSession, catalog, source_tables: Iterable[str]) -> DataFrame:
    """Oldest position still available in each existing change table.

    Columns ``source_table, low_lsn``; absent change tables give no row, and an
    empty one a NULL ``low_lsn``. One Spark job scans only the position column
    of every table.
    """
    return _bounds(spark, catalog, source_tables, "min", "low_lsn")


def high_watermarks(spark: SparkSession, catalog, source_tables: Iterable[str]) -> DataFrame:
    """Newest position of each existing change table (``source_table, high_lsn``)."""
    return _bounds(spark, catalog, source_tables, "max", "high_lsn")


def high_watermark(spark: SparkSession, catalog, manifest: DataFrame) -> DataFrame:
    """Newest log position per connection over the change tables of its active entries.

    One row per connection with an active entry; a change table named twice
    counts once, and a connection naming none that exist gets position zero.
    """
    from tidemark.plans.manifest import active_entries

    active = active_entries(manifest).select("connection_id", "source_table").distinct()
    names = sorted({r["source_table"] for r in active.select("source_table").distinct().collect()})
    marks = high_watermarks(spark, catalog, names)
    return (
        active.join(marks, "source_table", "left")
        .groupBy("connection_id")
        .agg(F.coalesce(F.max("high_lsn"), F.lit(ZERO_POSITION)).alias("high_lsn"))
    )


def _bounds(spark: SparkSession, catalog, source_tables: Iterable[str], agg: str, alias: str) -> DataFrame:
    parts = []
    for source_table in dict.fromkeys(source_tables):
        name = F.lit(source_table).alias("source_table")
        if catalog.retention_bounded:  # the database knows its bounds without a scan
            try:
                low, high = catalog.bounds(source_table)
            except TableNotFoundError:
                continue
            parts.append(spark.range(1).select(name, F.lit(high if agg == "max" else low).cast("string").alias(alias)))
            continue
        changes = catalog.find_changes(source_table)
        if changes is not None:
            parts.append(position_bound(changes, agg).select(name, F.col("lsn").alias(alias)))
    if not parts:
        schema = T.StructType([T.StructField("source_table", T.StringType()), T.StructField(alias, T.StringType())])
        return spark.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, parts)
