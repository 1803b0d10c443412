"""Queries that run the replication jobs end to end and read back what they wrote.

Every call works in a new folder below the session's shared folder
(``spark.checkpoint.dir``), so runs never see each other's replicas or
checkpoints, and returns DataFrames over the files it committed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import profiling
from tidemark.operators.changes import hex_encode_binary
from tidemark.operators.keys import resolve_key_columns
from tidemark.plans.replicate import raise_if_failed, replicate_tables
from tidemark.plans.sync import SyncContext, SyncResult, catch_up_sync, incremental_sync, initial_load, load_from_log
from tidemark.queries.common import (
    DINING_TABLES,
    MENU_CATALOG,
    RECEIPT_LINES,
    RECEIPT_PAYMENTS,
    RECEIPTS,
    SNAPSHOT_TIME,
    SYNC_TIME,
    catalog,
)
from tidemark.session import new_run_root
from tidemark.sinks.replica import ReplicaStore
from tidemark.sinks.retention import unneeded_files
from tidemark.state.checkpoints import HISTORY_COLUMNS, CheckpointLog


@dataclass
class Deployment:
    """A replica bootstrapped from its snapshot, with the deployment's checkpoint history imported."""

    ctx: SyncContext
    root: str


def bootstrap_receipts(spark: SparkSession, tables_dir: str, name: str) -> Deployment:
    """Load receipts from its snapshot, then import the recorded checkpoint history.

    The first load checkpoints into its own log; the sync that follows reads
    the imported history, as a deployment that already has state would.
    """
    root = new_run_root(spark, name)
    cat = catalog(spark, tables_dir)
    first = SyncContext.under(spark, cat, root, checkpoints=CheckpointLog(spark, f"{root}/_bootstrap_checkpoints"))
    initial_load(first, RECEIPTS, SNAPSHOT_TIME)
    history = CheckpointLog(spark, f"{root}/_checkpoints")
    history.seed(cat.read("sync_checkpoints"))
    return Deployment(SyncContext.under(spark, cat, root, checkpoints=history), root)


def synced_receipts(spark: SparkSession, tables_dir: str, name: str = "incremental") -> tuple[Deployment, SyncResult]:
    deployment = bootstrap_receipts(spark, tables_dir, name)
    result = incremental_sync(deployment.ctx, RECEIPTS, SYNC_TIME)
    return deployment, result


def receipts_initial_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First load of receipts, read back from the written replica."""
    ctx = SyncContext.under(spark, catalog(spark, tables_dir), new_run_root(spark, "initial-load"))
    initial_load(ctx, RECEIPTS, SNAPSHOT_TIME)
    return ctx.replicas.read(RECEIPTS.table_id)


def receipts_incremental_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts replica after resuming from its checkpoint and merging up to the high watermark."""
    deployment, _ = synced_receipts(spark, tables_dir)
    return deployment.ctx.replicas.read(RECEIPTS.table_id)


def receipts_written_replica(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged receipts replica read back from its date-partitioned files."""
    deployment, result = synced_receipts(spark, tables_dir, "write-replica")
    return deployment.ctx.replicas.read(RECEIPTS.table_id, result.replica)


def receipts_rows_by_sync_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replica rows per sync date after the receipts sync."""
    deployment, _ = synced_receipts(spark, tables_dir, "rows-by-date")
    return profiling.rows_by_sync_date(deployment.ctx.replicas.read(RECEIPTS.table_id))


def receipts_checkpoint_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The checkpoint history after a successful receipts sync."""
    deployment, _ = synced_receipts(spark, tables_dir, "commit-checkpoint")
    return deployment.ctx.checkpoints.history().select(*HISTORY_COLUMNS)


def receipts_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys where the synced receipts replica and the source snapshot disagree."""
    deployment, _ = synced_receipts(spark, tables_dir, "reconcile")
    replica = deployment.ctx.replicas.read(RECEIPTS.table_id)
    # binary columns are hexadecimal text in a replica
    snapshot = hex_encode_binary(catalog(spark, tables_dir).snapshot(RECEIPTS.source_table))
    return profiling.reconcile_replica(replica, snapshot, resolve_key_columns(RECEIPTS.primary_key, snapshot.columns))


def receipts_catch_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts replica caught up in consecutive ranges, each checkpointed before the next."""
    deployment = bootstrap_receipts(spark, tables_dir, "catch-up")
    catch_up_sync(deployment.ctx, RECEIPTS, SYNC_TIME, ranges=4)
    return deployment.ctx.replicas.read(RECEIPTS.table_id)


def _load_and_replay(spark: SparkSession, tables_dir: str, spec, name: str) -> SyncContext:
    ctx = SyncContext.under(spark, catalog(spark, tables_dir), new_run_root(spark, name))
    initial_load(ctx, spec, SNAPSHOT_TIME, replay_log=True)
    incremental_sync(ctx, spec, SYNC_TIME)
    return ctx


def receipt_lines_replica(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipt lines loaded from the snapshot, repeated keys resolved, then the whole log merged."""
    ctx = _load_and_replay(spark, tables_dir, RECEIPT_LINES, "receipt-lines")
    return ctx.replicas.read(RECEIPT_LINES.table_id)


def dining_tables_replica(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dining tables loaded from the snapshot, then the whole log merged by the three-column key."""
    ctx = _load_and_replay(spark, tables_dir, DINING_TABLES, "dining-tables")
    return ctx.replicas.read(DINING_TABLES.table_id)


def receipt_payments_replica(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments built from their change log alone; rows that the export spoiled are set aside."""
    ctx = SyncContext.under(spark, catalog(spark, tables_dir), new_run_root(spark, "payments"))
    load_from_log(ctx, RECEIPT_PAYMENTS, SYNC_TIME)
    return ctx.replicas.read(RECEIPT_PAYMENTS.table_id)


def menu_catalog_replica(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dish list after its first load and a later run, which has no changes to read and leaves it as it is."""
    cat, root = catalog(spark, tables_dir), new_run_root(spark, "menu")
    for time, mode in ((SNAPSHOT_TIME, "snapshot"), (SYNC_TIME, "none")):
        report = replicate_tables(spark, cat.read("sync_manifest"), cat, root, time, connection_id=MENU_CATALOG.connection_id,
                                  source_tables=[MENU_CATALOG.source_table])
        raise_if_failed(report)
        if [r["mode"] for r in report.collect()] != [mode]:
            raise RuntimeError(f"the run of {time} should have been: {mode}")
    return ReplicaStore(spark, root).read(MENU_CATALOG.table_id)


def unneeded_receipts_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that could go after the receipts sync, if only the newest replica version is kept."""
    deployment, _ = synced_receipts(spark, tables_dir, "retention")
    return unneeded_files(deployment.ctx.replicas, keep_versions=1)


def orphan_receipt_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Synced receipt lines whose receipt is not live in the synced receipts replica."""
    lines = receipt_lines_replica(spark, tables_dir)
    receipts = receipts_incremental_sync(spark, tables_dir)
    return profiling.orphan_rows(lines, receipts, "pr_detail_id", "pr_key", "pr_key")


def manifest_run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report of a multi-table run of every active manifest entry into an empty root."""
    cat = catalog(spark, tables_dir)
    report = replicate_tables(spark, cat.read("sync_manifest"), cat, new_run_root(spark, "replicate"), SNAPSHOT_TIME,
                              parallelism=4)
    return report.select("connection_id", "target_dataset", "target_table", "mode", "status", "rows", "to_lsn",
                         "error")
