"""Command line: ``python -m tidemark {replicate,plan} ...``.

``replicate`` runs every active manifest entry (initial load or incremental
sync) and prints the report; it exits with status 1 when any table failed.
``plan`` prints what the next run would do, without writing anything.
"""

from __future__ import annotations

import argparse
import sys
from datetime import datetime, timezone


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tidemark")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("replicate", "plan"):
        p = sub.add_parser(name)
        p.add_argument("--tables", required=True, help="folder with one table per source, change table and manifest")
        p.add_argument("--format", default="parquet", help="Spark file format of the tables")
        p.add_argument("--manifest", default="sync_manifest", help="name of the manifest table")
        p.add_argument("--root", help="folder for replicas, staging and checkpoints")
        p.add_argument("--checkpoints", help="checkpoint table to plan against (plan only)")
        p.add_argument("--connection", help="run only this connection's entries")
        p.add_argument("--master", help="Spark master, for local runs")
        p.add_argument("--parallelism", type=int, default=1, help="tables synced at the same time")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    from tidemark.plans.pending import pending_ranges
    from tidemark.plans.replicate import replicate_tables
    from tidemark.session import build_session
    from tidemark.sources.catalog import FileCatalog
    from tidemark.sources.scans import high_watermark, low_watermark
    from tidemark.state.checkpoints import CheckpointLog

    spark = build_session(args.master)
    suffix = "" if args.format != "parquet" else ".parquet"
    catalog = FileCatalog(spark, args.tables, fmt=args.format, suffix=suffix)
    manifest = catalog.read(args.manifest)
    if args.command == "plan":
        if args.checkpoints:
            history = spark.read.parquet(args.checkpoints)
        elif args.root:
            history = CheckpointLog(spark, f"{args.root.rstrip('/')}/_checkpoints").history()
        else:
            raise SystemExit("plan needs --checkpoints or --root")
        names = sorted({r["source_table"] for r in manifest.select("source_table").distinct().collect()})
        plan = pending_ranges(manifest, history, high_watermark(spark, catalog, manifest),
                              low_watermark(spark, catalog, names))
        plan.show(truncate=False)
        return 0
    if not args.root:
        raise SystemExit("replicate needs --root")
    run_time = datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)
    report = replicate_tables(spark, manifest, catalog, args.root, run_time,
                              connection_id=args.connection, parallelism=args.parallelism).cache()
    report.show(truncate=False)
    return 1 if report.where("status = 'failed'").count() else 0


if __name__ == "__main__":
    sys.exit(main())
