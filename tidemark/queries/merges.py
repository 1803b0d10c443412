"""Queries that collapse and merge change rows, computed without writing anything."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.positions import ZERO_POSITION
from tidemark.operators import merge as m
from tidemark.operators import profiling
from tidemark.operators.changes import clean_changes, drop_before_images, drop_end_lsn
from tidemark.operators.history import (
    clean_without_time,
    net_changes,
    net_changes_by_day,
    state_as_of_position,
    sync_day_ends,
    value_changes,
    version_history,
)
from tidemark.operators.keys import resolve_key_columns
from tidemark.plans.sync import initial_replica, split_positions
from tidemark.queries.common import (
    AS_OF_POSITION,
    DINING_TABLES,
    RANGE_HI,
    RANGE_LO,
    RECEIPT_LINES,
    RECEIPTS,
    SNAPSHOT_TIME,
    SYNC_TIME,
    catalog,
    read,
)
from tidemark.sources.scans import change_range_scan


def _receipts_keys(df: DataFrame) -> list[str]:
    return resolve_key_columns(RECEIPTS.primary_key, df.columns)


def _whole_feed(changes: DataFrame) -> DataFrame:
    return drop_end_lsn(drop_before_images(changes))


def receipts_initial_replica(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The receipts replica a first load creates, with its ``sync_date``."""
    snapshot = read(spark, tables_dir, RECEIPTS.snapshot_name)
    return m.with_sync_date(initial_replica(snapshot, _receipts_keys(snapshot), SNAPSHOT_TIME))


def receipts_cleaned_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole receipts change log cleaned as one batch at the sync time."""
    return clean_changes(_whole_feed(read(spark, tables_dir, RECEIPTS.change_table_name)), SYNC_TIME)


def dining_tables_latest_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest change per dining table (three-column key), deletes included."""
    changes = read(spark, tables_dir, DINING_TABLES.change_table_name)
    keys = resolve_key_columns(DINING_TABLES.primary_key, changes.columns)
    return m.latest_per_key(clean_without_time(_whole_feed(changes)), keys)


def receipts_live_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live receipts according to the change log alone."""
    changes = read(spark, tables_dir, RECEIPTS.change_table_name)
    return m.current_state(clean_without_time(_whole_feed(changes)), _receipts_keys(changes))


def receipts_merge_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The initial receipts replica minus keys whose newest change deletes them."""
    replica = receipts_initial_replica(spark, tables_dir)
    return m.merge_delete(replica, receipts_cleaned_feed(spark, tables_dir), _receipts_keys(replica))


def receipts_merge_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The initial receipts replica with matched rows overwritten by their newest change."""
    replica = receipts_initial_replica(spark, tables_dir)
    return m.merge_update(replica, receipts_cleaned_feed(spark, tables_dir), _receipts_keys(replica))


def receipts_merge_insert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The initial receipts replica plus the newest change of every key it lacks."""
    replica = receipts_initial_replica(spark, tables_dir)
    return m.merge_insert(replica, receipts_cleaned_feed(spark, tables_dir), _receipts_keys(replica))


def receipts_apply_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The initial receipts replica after merging one change range."""
    replica = receipts_initial_replica(spark, tables_dir)
    changes = read(spark, tables_dir, RECEIPTS.change_table_name)
    batch = clean_changes(change_range_scan(changes, RANGE_LO, RANGE_HI), SYNC_TIME)
    return m.apply_changes(replica, batch, _receipts_keys(replica))


def receipts_as_of_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts as they stood at a log position: snapshot plus changes up to it."""
    snapshot = read(spark, tables_dir, RECEIPTS.snapshot_name)
    changes = read(spark, tables_dir, RECEIPTS.change_table_name)
    return state_as_of_position(snapshot, changes, _receipts_keys(snapshot), AS_OF_POSITION)


def receipts_net_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One net change per receipt over a position range."""
    changes = read(spark, tables_dir, RECEIPTS.change_table_name)
    cleaned = clean_without_time(change_range_scan(changes, RANGE_LO, RANGE_HI))
    net = net_changes(cleaned, _receipts_keys(changes))
    return net.drop("cdc_seqval", "cdc_update_mask")


def receipts_deleted_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts whose newest change deletes them, and whether the snapshot held them."""
    changes = read(spark, tables_dir, RECEIPTS.change_table_name)
    snapshot = read(spark, tables_dir, RECEIPTS.snapshot_name)
    return profiling.deleted_keys(changes, snapshot, _receipts_keys(changes))


def receipts_audit_trail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value that an update altered in a receipt, and when."""
    return value_changes(read(spark, tables_dir, RECEIPTS.change_table_name), ["pr_key"], "modified_at")


def receipts_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every receipt, with the log positions between which it held."""
    snapshot = read(spark, tables_dir, RECEIPTS.snapshot_name)
    changes = read(spark, tables_dir, RECEIPTS.change_table_name)
    newest = catalog(spark, tables_dir).bounds(RECEIPTS.source_table)[1] or ZERO_POSITION
    bounds = split_positions(changes, ZERO_POSITION, newest, ranges=32)
    return version_history(snapshot, changes, _receipts_keys(snapshot), bounds)


def net_changes_per_sync_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys inserted, updated and deleted overall per table and sync date, for the run report."""
    checkpoints = read(spark, tables_dir, "sync_checkpoints")

    def table_counts(spec) -> DataFrame:
        changes = read(spark, tables_dir, spec.change_table_name)
        newest = catalog(spark, tables_dir).bounds(spec.source_table)[1] or ZERO_POSITION
        ends = sync_day_ends(checkpoints, spec.table_id) | {SYNC_TIME.date(): newest}
        keys = resolve_key_columns(spec.primary_key, changes.columns)
        counts = net_changes_by_day(clean_without_time(_whole_feed(changes)), keys, ends)
        return counts.select(F.lit(spec.source_table).alias("source_table"), "*")

    return reduce(DataFrame.unionByName, map(table_counts, (RECEIPTS, RECEIPT_LINES, DINING_TABLES)))
