"""Checks and reports over snapshots, change tables and replicas.

They size a sync before it runs, find faults in change feeds, and compare
replicas with their sources. All are aggregates or joins that reduce data
before the shuffle; none collects rows to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.envelope import OP_DELETE, OP_UPDATE_BEFORE, SYNC_DATE, is_envelope, payload_columns
from tidemark.functions.positions import POSITION_BYTES, hex_text
from tidemark.operators.merge import latest_per_key, q
from tidemark.sources.scans import raw_column


def _envelope(changes: DataFrame) -> tuple[str, str, str]:
    return raw_column(changes, "start_lsn"), raw_column(changes, "seqval"), raw_column(changes, "operation")


def change_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows per change table and operation, as stored and with replays counted once.

    A replayed row repeats its (position, sequence, operation), which identify
    a change, so the distinct count groups by those three small columns only:
    the shuffle carries about 25 bytes per row whatever the payload width.
    """
    parts = []
    for name, changes in tables.items():
        lsn, seq, op = _envelope(changes)
        per_change = changes.groupBy(q(op).alias("operation"), q(lsn), q(seq)).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            per_change.groupBy("operation")
            .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .select(
                F.lit(name).alias("source_table"),
                F.col("operation").cast("int").alias("operation"),
                F.col("rows").cast("bigint").alias("rows"),
                F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def distinct_changes(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys and change identity of every change but before-images, replays once."""
    lsn, seq, op = _envelope(changes)
    return (
        changes.where(~q(op).eqNullSafe(OP_UPDATE_BEFORE))
        .select(*[q(k) for k in keys], q(lsn), q(seq), q(op))
        .distinct()
    )


def top_changed_keys(changes: DataFrame, key: str, n: int = 10) -> DataFrame:
    """The ``n`` keys with the most distinct changes: ``rank, <key>, changes``.

    Replays are removed on (key, position, sequence, operation), which spreads
    a hot key over all reducers; the per-key count then aggregates partially
    before its shuffle, and the top ``n`` is taken per partition before the
    final merge. Ties go to the smaller key.
    """
    counts = distinct_changes(changes, [key]).groupBy(q(key)).agg(F.count(F.lit(1)).alias("changes"))
    top = counts.orderBy(F.col("changes").desc(), q(key).asc()).limit(n)
    ranked = Window.orderBy(F.col("changes").desc(), q(key).asc())
    return top.select(F.row_number().over(ranked).alias("rank"), q(key), F.col("changes").cast("bigint"))


def deleted_keys(changes: DataFrame, snapshot: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys whose newest change is a delete, with its position and whether the snapshot holds the key."""
    lsn, seq, op = _envelope(changes)
    slim = changes.where(~q(op).eqNullSafe(OP_UPDATE_BEFORE)).select(*[q(k) for k in keys], q(lsn), q(seq), q(op))
    deletes = latest_per_key(slim, keys).where(q(op) == OP_DELETE)
    held = snapshot.select(*[q(k) for k in keys]).distinct().withColumn("in_snapshot", F.lit(True))
    out = deletes.join(held, list(keys), "left")
    return out.select(
        *[q(k) for k in keys],
        hex_text(q(lsn)).alias("cdc_start_lsn"),
        F.coalesce(F.col("in_snapshot"), F.lit(False)).alias("in_snapshot"),
    )


def estimate_changed_keys(tables: Mapping[str, tuple[DataFrame, Sequence[str]]], rsd: float = 0.005) -> DataFrame:
    """Approximate distinct changed keys per change table (HyperLogLog++).

    Before-images and keys with a NULL part are not counted. The default
    relative standard deviation of 0.5% keeps the estimate well inside 2% of
    the exact count, with 64 KiB of sketch per task.
    """
    parts = []
    for name, (changes, keys) in tables.items():
        _, _, op = _envelope(changes)
        key_value = q(keys[0]) if len(keys) == 1 else F.struct(*[q(k) for k in keys])
        complete = reduce(lambda a, b: a & b, [q(k).isNotNull() for k in keys])
        parts.append(
            changes.where(~q(op).eqNullSafe(OP_UPDATE_BEFORE) & complete).agg(
                F.approx_count_distinct(key_value, rsd).cast("double").alias("changed_keys")
            ).select(F.lit(name).alias("source_table"), "changed_keys")
        )
    return reduce(DataFrame.unionByName, parts)


def snapshot_duplicate_keys(snapshot: DataFrame, key: str) -> DataFrame:
    """Declared keys held by more than one snapshot row: ``<key>, copies, distinct_rows``.

    Rows are compared on every column, NULL equal to NULL.
    """
    repeated = snapshot.groupBy(q(key)).agg(F.count(F.lit(1)).alias("__n")).where("__n > 1").select(q(key).alias("__key"))
    # only the rows of repeated keys are compared whole
    rows = snapshot.join(repeated, q(key).eqNullSafe(F.col("__key")), "left_semi")
    per_row = rows.groupBy(*[q(c) for c in snapshot.columns]).agg(F.count(F.lit(1)).alias("__n"))
    return (
        per_row.groupBy(q(key))
        .agg(F.sum("__n").cast("bigint").alias("copies"), F.count(F.lit(1)).cast("bigint").alias("distinct_rows"))
        .where(F.col("copies") > 1)
    )


def envelope_faults(changes: DataFrame, keys: Sequence[str]) -> dict[str, F.Column]:
    """Boolean checks of a raw change row's envelope and key."""
    lsn, seq, op = _envelope(changes)
    return {
        "bad_position": q(lsn).isNull() | (F.octet_length(q(lsn)) != POSITION_BYTES),
        "bad_seqval": q(seq).isNull() | (F.octet_length(q(seq)) != POSITION_BYTES),
        "bad_operation": q(op).isNull() | ~q(op).between(1, 4),
        "null_key": reduce(lambda a, b: a | b, [q(k).isNull() for k in keys]),
    }


#: Column that names the failed checks of a row; sources may not have one of this name.
FAULTS = "tidemark_faults"


def fault_names(changes: DataFrame, keys: Sequence[str]) -> F.Column:
    """The names of the checks a raw change row fails, as an array (empty when valid)."""
    faults = envelope_faults(changes, keys)
    return F.filter(F.array(*[F.when(c, F.lit(name)) for name, c in faults.items()]), lambda x: x.isNotNull())


def flag_faults(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows with the names of the checks they fail in ``tidemark_faults``."""
    if FAULTS in changes.columns:
        raise ValueError(f"column name {FAULTS} is reserved for the checks of change rows")
    return changes.withColumn(FAULTS, fault_names(changes, keys))


def split_valid_changes(changes: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(rows passing every check, failing rows with ``tidemark_faults`` naming the checks)."""
    flagged = flag_faults(changes, keys)
    return flagged.where(F.size(FAULTS) == 0).drop(FAULTS), flagged.where(F.size(FAULTS) > 0)


def quarantine_report(failing: DataFrame, source_table: str, keys: Sequence[str]) -> DataFrame:
    """Rows set aside by ``split_valid_changes``, in columns that all tables share."""
    lsn, seq, op = _envelope(failing)
    text = lambda c: F.lower(F.hex(q(c)))
    return failing.select(
        F.lit(source_table).alias("source_table"), F.array(*[q(k).cast("string") for k in keys]).alias("key_values"),
        text(lsn).alias("ct_start_lsn"), text(seq).alias("ct_seqval"), q(op).alias("ct_operation"),
        F.col(FAULTS).alias("failed_checks"),
    )


def validate_change_feed(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Fault counts per change table: ``source_table, rows, bad_position, bad_seqval,
    bad_operation, null_key``; a row counts in every check it fails."""
    parts = []
    for name, (changes, keys) in tables.items():
        faults = envelope_faults(changes, keys)
        parts.append(
            changes.agg(
                F.count(F.lit(1)).alias("rows"),
                *[F.count(F.when(c, 1)).alias(n) for n, c in faults.items()],
            ).select(F.lit(name).alias("source_table"), "rows", *faults.keys())
        )
    return reduce(DataFrame.unionByName, parts)


def schema_drift(snapshot_columns: Sequence[str], change_columns: Sequence[str]) -> tuple[list[str], list[str]]:
    """(payload columns the snapshot lacks, snapshot columns the payload lacks), each sorted."""
    payload = [c for c in change_columns if not c.startswith("ct_") and not is_envelope(c)]
    return sorted(set(payload) - set(snapshot_columns)), sorted(set(snapshot_columns) - set(payload))


def detect_schema_drift(spark: SparkSession, manifest: DataFrame, catalog) -> DataFrame:
    """Column drift between each active entry's change table and snapshot.

    Only schemas are compared (no data is read): ``connection_id,
    target_table, added, missing``.
    """
    from tidemark.plans.manifest import active_entries

    entries = (
        active_entries(manifest)
        .select("connection_id", "target_table", "source_table")
        .distinct()
        .collect()
    )
    rows = []
    for e in sorted(entries, key=lambda r: (r["connection_id"], r["target_table"], r["source_table"])):
        snapshot, changes = catalog.find_snapshot(e["source_table"]), catalog.find_changes(e["source_table"])
        if snapshot is None or changes is None:
            continue
        added, missing = schema_drift(snapshot.columns, changes.columns)
        rows.append((e["connection_id"], e["target_table"], added, missing))
    schema = T.StructType(
        [
            T.StructField("connection_id", T.StringType()),
            T.StructField("target_table", T.StringType()),
            T.StructField("added", T.ArrayType(T.StringType())),
            T.StructField("missing", T.ArrayType(T.StringType())),
        ]
    )
    return spark.createDataFrame(rows, schema)


def orphan_rows(
    child: DataFrame,
    parent: DataFrame,
    child_key: str,
    foreign_key: str,
    parent_key: str,
) -> DataFrame:
    """Child rows whose foreign key has no live parent row: ``<child_key>, <foreign_key>``.

    An anti join: only the parent's key column is read, and Spark broadcasts it
    when its measured size allows.
    """
    parents = parent.select(q(parent_key).alias("__parent_key")).distinct()
    return (
        child.join(parents, q(foreign_key) == F.col("__parent_key"), "left_anti")
        .select(q(child_key), q(foreign_key))
    )


def rows_by_sync_date(replica: DataFrame) -> DataFrame:
    """Replica rows per sync date; reads only the partition values."""
    return replica.groupBy(SYNC_DATE).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def row_fingerprint(columns: Sequence[str]) -> F.Column:
    """A 64-bit hash of a row's values plus its NULL pattern."""
    nulls = F.concat_ws("", *[F.when(q(c).isNull(), F.lit("1")).otherwise(F.lit("0")) for c in columns])
    return F.xxhash64(nulls, *[q(c) for c in columns])


def reconcile_replica(replica: DataFrame, snapshot: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that are missing from, extra in, or different in a replica compared
    with a fresh source snapshot: ``<keys>, status, columns``.

    Both sides are reduced to keys and a row fingerprint before the full outer
    join, so the shuffle carries a few bytes per row. Only keys whose
    fingerprints differ are compared column by column, to name the columns.
    Envelope and load-time columns are not compared.
    """
    payload = [c for c in payload_columns(replica.columns) if c in snapshot.columns and c not in keys]
    key_cols = [q(k) for k in keys]
    left = replica.select(*key_cols, row_fingerprint(payload).alias("__r"))
    right = snapshot.select(*key_cols, row_fingerprint(payload).alias("__s"))
    joined = left.join(right, list(keys), "full_outer")
    status = (
        F.when(F.col("__r").isNull(), F.lit("missing"))
        .when(F.col("__s").isNull(), F.lit("extra"))
        .when(F.col("__r") != F.col("__s"), F.lit("different"))
    )
    flagged = joined.withColumn("status", status).where(F.col("status").isNotNull()).select(*key_cols, "status")
    different = flagged.where(F.col("status") == "different").select(*key_cols)
    r = replica.join(different, list(keys), "left_semi").select(*key_cols, *[q(c).alias("__r_" + c) for c in payload])
    s = snapshot.join(different, list(keys), "left_semi").select(*key_cols, *[q(c).alias("__s_" + c) for c in payload])
    diffs = r.join(s, list(keys), "inner").select(
        *key_cols,
        F.filter(
            F.array(*[F.when(~F.col("__r_" + c).eqNullSafe(F.col("__s_" + c)), F.lit(c)) for c in payload]),
            lambda x: x.isNotNull(),
        ).alias("columns"),
    )
    return flagged.join(diffs, list(keys), "left").select(
        *key_cols, "status", F.coalesce(F.col("columns"), F.array().cast("array<string>")).alias("columns")
    )


def pending_changes(spark: SparkSession, plan: DataFrame, feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Change rows waiting for each planned table, for sizing its next run.

    ``plan`` has ``connection_id, source_table, target_dataset, target_table,
    from_lsn, to_lsn`` (see :func:`tidemark.plans.pending.pending_ranges`;
    ``from_lsn`` NULL means from the oldest position, ``action`` 'none' that nothing waits). ``feeds`` maps source
    tables to raw change tables. The plan holds one row per table, so it is
    collected, and each range is read with its bounds pushed into the scan;
    before-images are left out and replays count once.
    """
    from tidemark.functions.positions import ZERO_POSITION
    from tidemark.sources.scans import change_range_scan

    schema = T.StructType(
        [T.StructField(c, T.StringType()) for c in ("connection_id", "target_dataset", "target_table")]
        + [T.StructField("pending_rows", T.LongType())]
    )
    parts = []
    for row in plan.collect():
        feed = feeds.get(row["source_table"])
        ids = [F.lit(row[c]).alias(c) for c in ("connection_id", "target_dataset", "target_table")]
        if feed is None or row["to_lsn"] is None:
            continue
        if row["action"] == "none":
            parts.append(spark.range(1).select(*ids, F.lit(0).cast("bigint").alias("pending_rows")))
            continue
        ranged = change_range_scan(feed, row["from_lsn"] or ZERO_POSITION, row["to_lsn"])
        lsn, seq, op = _envelope(ranged)
        parts.append(ranged.select(q(lsn), q(seq), q(op)).distinct().agg(
            F.count(F.lit(1)).cast("bigint").alias("pending_rows")).select(*ids, "pending_rows"))
    if not parts:
        return spark.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, parts)


def changes_by_day(tables: Mapping[str, DataFrame], time_column: str = "modified_at") -> DataFrame:
    """Distinct changes per table, day of change and operation: ``source_table, change_date, operation, rows``.

    Before-images are left out and replays count once. The day is the date of
    the row's own change time, so late or back-dated rows count on their day.
    """
    parts = []
    for name, changes in tables.items():
        lsn, seq, op = _envelope(changes)
        distinct = (
            changes.where(~q(op).eqNullSafe(OP_UPDATE_BEFORE))
            .select(F.to_date(q(time_column)).alias("change_date"), q(op).alias("operation"), q(lsn), q(seq))
            .distinct()
        )
        parts.append(
            distinct.groupBy("change_date", "operation")
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
            .select(F.lit(name).alias("source_table"), "change_date", F.col("operation").cast("int"), "rows")
        )
    return reduce(DataFrame.unionByName, parts)
