"""Queries over the raw sources: scans, envelope clean-up, feed checks and log bounds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import changes as ops
from tidemark.operators import profiling
from tidemark.operators.keys import resolve_key_columns
from tidemark.operators.pieces import key_pieces
from tidemark.plans.manifest import active_entries
from tidemark.plans.pending import pending_ranges
from tidemark.queries.common import CHANGE_TABLES, RANGE_HI, RANGE_LO, RECEIPTS, SYNC_TIME, catalog, read
from tidemark.session import new_run_root
from tidemark.sources import scans
from tidemark.sources.catalog import change_table_name, snapshot_name
from tidemark.state.checkpoints import read_checkpoints


def receipts_snapshot_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row and column of the receipts source, types as stored."""
    return scans.snapshot_scan(catalog(spark, tables_dir), RECEIPTS.source_table)


def receipts_change_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts changes between two positions, as the source's change function returns them."""
    changes = catalog(spark, tables_dir).changes(RECEIPTS.source_table)
    return scans.change_range_scan(changes, RANGE_LO, RANGE_HI)


#: The tables that a first load or a sync reads, with the columns that order them.
READ_KEYS = {
    "receipts": ["pr_key"], "receipt_lines": ["pr_detail_id"], "dining_tables": ["area_id", "dinner_table_id", "workstation_id"],
    "menu_catalog": ["item_id"], **{change_table_name(table): ["ct_start_lsn"] for table in CHANGE_TABLES},
}


def read_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranges of keys, or of log positions, in which each source table can be read side by side."""
    parts = [key_pieces(read(spark, tables_dir, name), keys).select(F.lit(name).alias("table_name"), "*") for name, keys in READ_KEYS.items()]
    return reduce(DataFrame.unionByName, parts)


def receipts_snapshot_as_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The receipts snapshot as inserts at position zero."""
    return ops.snapshot_as_changes(read(spark, tables_dir, RECEIPTS.snapshot_name))


def receipts_renamed_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The receipts change table with ``cdc_`` envelope names."""
    return ops.rename_cdc_columns(read(spark, tables_dir, RECEIPTS.change_table_name))


def receipts_hex_binaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The receipts change table with every binary column as lower-case hex."""
    return ops.hex_encode_binary(read(spark, tables_dir, RECEIPTS.change_table_name))


def receipts_stamped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The receipts snapshot with the run's load time."""
    return ops.stamp_sync_time(read(spark, tables_dir, RECEIPTS.snapshot_name), SYNC_TIME)


def _receipts_whole_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole receipts change table as a change range: no before-images, no end position."""
    changes = read(spark, tables_dir, RECEIPTS.change_table_name)
    return ops.drop_end_lsn(ops.drop_before_images(changes))


def _receipts_range_cleaned_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    whole = _receipts_whole_range(spark, tables_dir)
    return ops.stamp_sync_time(ops.hex_encode_binary(ops.rename_cdc_columns(whole)), SYNC_TIME)


def receipts_conformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned receipts changes with pinned envelope and timestamp types."""
    return ops.conform_types(_receipts_range_cleaned_steps(spark, tables_dir))


def receipts_clean_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole receipts change table cleaned for staging."""
    return ops.clean_changes(_receipts_whole_range(spark, tables_dir), SYNC_TIME)


def receipts_without_before_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts changes without update before-images."""
    return ops.drop_before_images(read(spark, tables_dir, RECEIPTS.change_table_name))


def receipts_without_replays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts changes with rows delivered twice collapsed to one."""
    return ops.drop_replayed_rows(read(spark, tables_dir, RECEIPTS.change_table_name))


def receipts_without_deletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned receipts changes without delete rows."""
    return ops.drop_deletes(receipts_clean_changes(spark, tables_dir))


def _change_tables(spark: SparkSession, tables_dir: str) -> dict:
    cat = catalog(spark, tables_dir)
    return {name: (cat.changes(name), keys) for name, keys in CHANGE_TABLES.items()}


def change_feed_faults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelope and key faults per change table; failing rows go to a side table in a new shared folder."""
    tables, place = _change_tables(spark, tables_dir), new_run_root(spark, "quarantine")
    for name, (changes, keys) in tables.items():
        profiling.split_valid_changes(changes, keys)[1].write.parquet(f"{place}/{name}")
    return profiling.validate_change_feed(tables)


def quarantined_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of each change table that a sync sets aside, read back from their side tables."""
    tables, place = _change_tables(spark, tables_dir), new_run_root(spark, "quarantine")
    tables["dbo.receipt_payments"] = (read(spark, tables_dir, "dbo_receipt_payments_ct"), ("payment_id",))
    parts = []
    for name, (changes, keys) in tables.items():
        profiling.split_valid_changes(changes, keys)[1].write.parquet(f"{place}/{name}")
        parts.append(profiling.quarantine_report(spark.read.parquet(f"{place}/{name}"), name, keys))
    return reduce(DataFrame.unionByName, parts)


def change_counts_by_operation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored and distinct change rows per change table and operation."""
    return profiling.change_counts({n: df for n, (df, _) in _change_tables(spark, tables_dir).items()})


def changed_keys_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct changed keys per change table."""
    return profiling.estimate_changed_keys(_change_tables(spark, tables_dir))


def change_table_low_watermarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Oldest available position of each change table."""
    return scans.low_watermark(spark, catalog(spark, tables_dir), list(CHANGE_TABLES))


def connection_high_watermarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest position per connection over its active entries' change tables."""
    cat = catalog(spark, tables_dir)
    return scans.high_watermark(spark, cat, cat.read("sync_manifest"))


def receipts_top_changed_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten receipts with the most distinct changes."""
    return profiling.top_changed_keys(read(spark, tables_dir, RECEIPTS.change_table_name), "pr_key", 10)


def receipt_lines_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared receipt-line keys that repeat in the snapshot."""
    return profiling.snapshot_duplicate_keys(read(spark, tables_dir, "receipt_lines"), "pr_detail_id")


def manifest_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column drift between change tables and snapshots of active manifest entries."""
    cat = catalog(spark, tables_dir)
    return profiling.detect_schema_drift(spark, cat.read("sync_manifest"), cat)


def manifest_key_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each manifest entry's key mapped to its snapshot's columns, or the reason it cannot be."""
    from pyspark.sql import types as T

    cat = catalog(spark, tables_dir)
    entries = cat.read("sync_manifest").distinct().collect()
    rows = []
    for e in sorted(entries, key=lambda r: (r["connection_id"], r["target_dataset"], r["target_table"])):
        snapshot = cat.find(snapshot_name(e["source_table"]))
        if snapshot is None:
            rows.append((e["connection_id"], e["target_dataset"], e["target_table"], None,
                         f"snapshot {snapshot_name(e['source_table'])} not found"))
            continue
        try:
            keys = resolve_key_columns(list(e["primary_key"] or []), snapshot.columns)
            rows.append((e["connection_id"], e["target_dataset"], e["target_table"], keys, None))
        except ValueError as exc:
            rows.append((e["connection_id"], e["target_dataset"], e["target_table"], None, str(exc)))
    schema = T.StructType(
        [
            T.StructField("connection_id", T.StringType()),
            T.StructField("target_dataset", T.StringType()),
            T.StructField("target_table", T.StringType()),
            T.StructField("key_columns", T.ArrayType(T.StringType())),
            T.StructField("error", T.StringType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def current_checkpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last synced position per table from the checkpoint history."""
    return read_checkpoints(read(spark, tables_dir, "sync_checkpoints"))


def next_run_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the next run does for each active manifest entry."""
    cat = catalog(spark, tables_dir)
    manifest = cat.read("sync_manifest")
    names = [r["source_table"] for r in active_entries(manifest).select("source_table").distinct().collect()]
    return pending_ranges(
        manifest,
        cat.read("sync_checkpoints"),
        scans.high_watermark(spark, cat, manifest),
        scans.low_watermark(spark, cat, sorted(names)),
    )



def pending_change_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct change rows each planned table would apply next, from its checkpoint to the watermark."""
    from pyspark.sql import functions as F

    cat = catalog(spark, tables_dir)
    plan = next_run_plan(spark, tables_dir).where(F.col("action").isin("changes", "none"))
    manifest = active_entries(cat.read("sync_manifest")).select(
        "connection_id", "target_dataset", "target_table", "source_table").distinct()
    plan = plan.join(manifest, ["connection_id", "target_dataset", "target_table"])
    feeds = {name: cat.changes(name) for name in CHANGE_TABLES}
    return profiling.pending_changes(spark, plan, feeds)


def change_volume_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct changes per change table, day of change and operation, for monitoring load."""
    return profiling.changes_by_day({n: df for n, (df, _) in _change_tables(spark, tables_dir).items()})
