"""Multi-table runs driven by the sync manifest.

The manifest is configuration (one row per table), so it is collected to the
driver; each table's data work runs as distributed Spark jobs. Tables can run
concurrently in threads of one session, which Spark schedules side by side.
One failing table is reported and does not stop the others.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark.functions.positions import ZERO_POSITION
from tidemark.operators.keys import resolve_key_columns
from tidemark.plans.manifest import TableSpec, active_entries
from tidemark.plans.sync import SyncContext, SyncResult, sync_table
from tidemark.sources.catalog import TableNotFoundError

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("connection_id", T.StringType()),
        T.StructField("target_dataset", T.StringType()),
        T.StructField("target_table", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("from_lsn", T.StringType()),
        T.StructField("to_lsn", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


class ReplicationFailed(RuntimeError):
    """At least one table of a run failed; the report says which."""


def connection_watermarks(
    catalogs: Mapping[str, object], entries: list[TableSpec], recorded: Mapping[str, str | None]
) -> tuple[dict[str, str], dict[TableSpec, str]]:
    """Newest position per connection over its change tables, and why an entry's change table can't be read.

    ``recorded`` are the connections' positions so far. Only change rows from
    there on are read, and no watermark falls below.
    """
    marks, errors = {spec.connection_id: recorded.get(spec.connection_id) or ZERO_POSITION for spec in entries}, {}
    for spec in entries:
        try:
            newest = catalogs[spec.connection_id].newest(spec.source_table, marks[spec.connection_id])
            marks[spec.connection_id] = max(marks[spec.connection_id], newest or ZERO_POSITION)
        except TableNotFoundError:
            continue
        except Exception as exc:
            errors[spec] = f"{type(exc).__name__}: {exc}"
    return marks, errors


def replicate_tables(
    spark: SparkSession,
    manifest: DataFrame,
    catalog,
    root: str,
    run_time: datetime,
    connection_id: str | None = None,
    source_tables: Collection[str] | None = None,
    parallelism: int = 1,
    checkpoints=None,
) -> DataFrame:
    """Sync every active manifest entry and return a report, one row per entry run.

    ``catalog`` is the source of all connections, or a mapping from
    ``connection_id`` to each connection's own; an entry whose connection has
    none fails. Entries with ``active`` false are skipped (NULL counts as active); with
    ``connection_id`` only that connection's entries run, and with
    ``source_tables`` only those tables, up to the watermark of all. A
    connection's watermark is recorded and never falls, even if the table that
    had the newest change is inactive or unreadable later. Each entry is an
    initial load if its replica does not exist, else an incremental sync. Key
    names are checked against the source's columns before any data is read.
    Report columns: ``connection_id, target_dataset, target_table, mode,
    status, rows, from_lsn, to_lsn, error``.
    """
    rows = active_entries(manifest).collect()
    specs: list[TableSpec] = []
    conflicts: set[tuple[str, str, str]] = set()
    seen: dict[tuple[str, str, str], TableSpec] = {}
    for row in rows:
        if connection_id is not None and row["connection_id"] != connection_id:
            continue
        spec = TableSpec.from_row(row)
        target = (spec.connection_id, spec.target_dataset, spec.target_table)
        if target in seen and seen[target] != spec:
            conflicts.add(target)
            continue
        if target not in seen:
            seen[target] = spec
            specs.append(spec)
    specs.sort(key=lambda s: (s.connection_id, s.target_dataset, s.target_table))
    catalogs = catalog if isinstance(catalog, Mapping) else {spec.connection_id: catalog for spec in specs}
    ctx = SyncContext.under(spark, None, root, checkpoints=checkpoints)
    known = {c: ctx.watermarks.current(c) for c in {spec.connection_id for spec in specs}}
    marks, errors = connection_watermarks(catalogs, [spec for spec in specs if spec.connection_id in catalogs], known)
    marks = {c: ctx.watermarks.raise_to(c, mark, run_time) for c, mark in marks.items()}
    specs = [spec for spec in specs if source_tables is None or spec.source_table in source_tables]

    def run(spec: TableSpec) -> tuple:
        target = (spec.connection_id, spec.target_dataset, spec.target_table)
        if target in conflicts:
            return (*target, None, "failed", None, None, None, "conflicting manifest entries for this target")
        if spec.connection_id not in catalogs:
            return (*target, None, "failed", None, None, None, f"no source for connection {spec.connection_id}")
        mode = None
        try:
            if spec in errors:
                mode = "snapshot" if not ctx.replicas.exists(spec.table_id) else "changes"
                return (*target, mode, "failed", None, None, None, errors[spec])
            own = replace(ctx, catalog=catalogs[spec.connection_id])
            own.catalog.refresh(spec.source_table)
            snapshot = own.catalog.snapshot(spec.source_table)
            resolve_key_columns(spec.primary_key, snapshot.columns)
            mode = "snapshot" if not ctx.replicas.exists(spec.table_id) else "changes"
            result: SyncResult = sync_table(own, spec, run_time, watermark=marks[spec.connection_id])
            return (*target, result.mode, "ok", result.rows, result.from_lsn, result.to_lsn, None)
        except TableNotFoundError as exc:
            return (*target, mode or "snapshot", "failed", None, None, None, f"table not found: {exc}")
        except Exception as exc:
            return (*target, mode or "snapshot", "failed", None, None, None, f"{type(exc).__name__}: {exc}")

    if parallelism > 1:
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            report = list(pool.map(run, specs))
    else:
        report = [run(spec) for spec in specs]
    return spark.createDataFrame(report, REPORT_SCHEMA)


def raise_if_failed(report: DataFrame) -> None:
    """Mark the whole run failed when any entry failed."""
    failed = report.where("status = 'failed'").select("connection_id", "target_dataset", "target_table").collect()
    if failed:
        names = ", ".join(".".join(r) for r in failed)
        raise ReplicationFailed(f"{len(failed)} table(s) failed: {names}")
