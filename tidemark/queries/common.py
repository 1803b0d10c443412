"""Shared parameters of the point-of-sale replication queries.

The queries run over one folder holding the source snapshots, their exported
change tables (``dbo_<table>_ct``), the sync manifest and the checkpoint
history, one Parquet file per table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans.manifest import TableSpec
from tidemark.sources.catalog import FileCatalog

# Load times of the runs: the snapshot's moment and the end of the exported log.
SNAPSHOT_TIME = datetime(2026, 3, 8, 0, 0, 0)
SYNC_TIME = datetime(2026, 6, 1, 0, 0, 0)
RERUN_TIME = datetime(2026, 6, 2, 0, 0, 0)

# A change range straddling the first byte 0x7f/0x80 boundary, and a cut-off position.
RANGE_LO = "7ffd0000000000000000"
RANGE_HI = "80010000000000000000"
AS_OF_POSITION = "80000000000000000000"

# The receipts table as the point-of-sale connection replicates it.
RECEIPTS = TableSpec("pos_main", "dbo.receipts", "pos_replica", "receipts", ("PR_KEY",))
# Receipt lines: the source does not enforce pr_detail_id, so repeated snapshot
# rows are resolved by the newest modified_at, then line_no, then amount.
RECEIPT_LINES = TableSpec(
    "pos_main", "dbo.receipt_lines", "pos_replica", "receipt_lines", ("PR_DETAIL_ID",),
    tie_break=("modified_at", "line_no", "amount"),
)
DINING_TABLES = TableSpec(
    "pos_main", "dbo.dining_tables", "pos_replica", "dining_tables", ("AREA_ID", "DINNER_TABLE_ID", "WORKSTATION_ID")
)

# Payments have no snapshot, and their damaged log may name one position twice.
RECEIPT_PAYMENTS = TableSpec(
    "pos_main", "dbo.receipt_payments", "pos_replica", "receipt_payments", ("PAYMENT_ID",),
    tie_break=("cdc_operation", "modified_at", "amount", "pr_key", "method", "paid_at", "cdc_update_mask"),
)

# Dishes have no change table.
MENU_CATALOG = TableSpec("pos_main", "dbo.menu_catalog", "pos_replica", "menu_catalog", ("ITEM_ID",))

# Change tables and their resolved key columns.
CHANGE_TABLES = {
    "dbo.receipts": ("pr_key",),
    "dbo.receipt_lines": ("pr_detail_id",),
    "dbo.dining_tables": ("area_id", "dinner_table_id", "workstation_id"),
}


def catalog(spark: SparkSession, tables_dir: str) -> FileCatalog:
    return FileCatalog(spark, tables_dir)


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return catalog(spark, tables_dir).read(name)
