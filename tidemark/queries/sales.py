"""Daily sales per dish, kept up to date beside the replicas they are computed from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.plans.sync import SyncContext, incremental_sync, initial_load
from tidemark.queries.common import RECEIPT_LINES, RECEIPTS, SNAPSHOT_TIME, SYNC_TIME, catalog, read
from tidemark.session import new_run_root
from tidemark.sinks.daily import DailySummary

PAID = 1
SALES = T.StructType(
    [
        T.StructField("sale_date", T.DateType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("lines", T.LongType()),
        T.StructField("quantity", T.DecimalType(28, 3)),
        T.StructField("amount", T.DecimalType(29, 4)),
    ]
)


def paid_days(receipts: DataFrame) -> DataFrame:
    """Paid receipts with their day of sale."""
    return receipts.where(F.col("status") == PAID).select("pr_key", F.to_date("tran_date").alias("sale_date"))


def item_sales(paid: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines, quantity and amount per day and dish; returns count as negative."""
    sold = lines.select("pr_key", "item_id", "quantity", "amount").join(paid, "pr_key")
    return sold.groupBy("sale_date", "item_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity"), F.sum("amount").alias("amount"))


def refresh_item_sales(ctx: SyncContext, summary: DailySummary, before: dict | None = None) -> None:
    """Bring the summary up to the replicas' current versions.

    ``before`` holds the versions, by table id, that the summary was last made
    of. Only days of receipts that changed since, or whose lines did, are
    computed again: a receipt that moved counts for its old and its new day.
    """
    receipts, lines = ctx.replicas.read(RECEIPTS.table_id), ctx.replicas.read(RECEIPT_LINES.table_id)
    days = paid = paid_days(receipts)
    if before:
        gone, come = (paid_days(r) for r in _changes(ctx, before, RECEIPTS.table_id, "pr_key"))
        old_lines, new_lines = _changes(ctx, before, RECEIPT_LINES.table_id, "pr_detail_id")
        changed = old_lines.select("pr_key").union(new_lines.select("pr_key"))
        days = gone.union(come).union(paid.join(changed, "pr_key", "left_semi"))
    summary.refresh(days, lambda touched: item_sales(paid.join(touched, "sale_date", "left_semi"), lines))


def _changes(ctx: SyncContext, before: dict, table_id: str, key: str) -> tuple[DataFrame, DataFrame]:
    return ctx.replicas.changed_rows(before[table_id], ctx.replicas.current(table_id), [key])


def daily_item_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per day and dish after the first load and a sync of receipts and their lines."""
    root = new_run_root(spark, "item-sales")
    ctx = SyncContext.under(spark, catalog(spark, tables_dir), root)
    summary = DailySummary(spark, f"{root}/item_sales", SALES, "sale_date")
    for spec in (RECEIPTS, RECEIPT_LINES):
        initial_load(ctx, spec, SNAPSHOT_TIME, replay_log=True)
    loaded = {spec.table_id: ctx.replicas.current(spec.table_id) for spec in (RECEIPTS, RECEIPT_LINES)}
    refresh_item_sales(ctx, summary)
    for spec in (RECEIPTS, RECEIPT_LINES):
        incremental_sync(ctx, spec, SYNC_TIME)
    refresh_item_sales(ctx, summary, loaded)
    dishes = read(spark, tables_dir, "menu_catalog").select("item_id", "item_name")
    return summary.read().join(dishes, "item_id", "left").select("sale_date", "item_id", "item_name", "lines", "quantity", "amount")
