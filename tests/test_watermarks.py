"""A connection's watermark never falls, whatever its tables do."""

from datetime import datetime

import pytest

from tidemark.plans.manifest import TableSpec
from tidemark.plans.replicate import replicate_tables
from tidemark.plans.sync import SyncContext, incremental_sync
from tidemark.sources.catalog import FileCatalog
from tidemark.state.watermarks import WatermarkLog

RAW = "id int, v string, ct_start_lsn binary, ct_seqval binary, ct_operation int, ct_update_mask binary"
MANIFEST = "connection_id string, source_table string, target_dataset string, target_table string, primary_key array<string>, active boolean"
DAY = [datetime(2024, 1, d) for d in range(1, 10)]


def at(n):
    return format(n, "020x")


class Unreadable(FileCatalog):
    def changes(self, source_table):
        if source_table == "dbo.busy":
            raise OSError("made-up failure for the test")
        return super().changes(source_table)


@pytest.fixture
def place(spark, tmp_path):
    for name, position in (("quiet", 100), ("busy", 200)):
        spark.createDataFrame([(1, "a")], "id int, v string").write.parquet(f"{tmp_path}/{name}.parquet")
        row = (1, "b", bytearray(position.to_bytes(10, "big")), bytearray(10), 4, bytearray(b"\x01"))
        spark.createDataFrame([row], RAW).write.parquet(f"{tmp_path}/dbo_{name}_ct.parquet")
    return str(tmp_path)


def run(spark, catalog, day, busy=True, **options):
    manifest = spark.createDataFrame([("c", f"dbo.{t}", "ds", t, ["id"], t == "quiet" or busy) for t in ("quiet", "busy")], MANIFEST)
    report = replicate_tables(spark, manifest, catalog, f"{catalog.root}/root", DAY[day], **options).collect()
    return {r["target_table"]: (r["mode"], r["status"], r["to_lsn"]) for r in report}


def test_quiet_table_has_nothing_to_do_when_its_neighbour_drops_out(spark, place):
    assert run(spark, FileCatalog(spark, place), 0) == {t: ("snapshot", "ok", at(200)) for t in ("quiet", "busy")}
    assert run(spark, FileCatalog(spark, place), 1, busy=False) == {"quiet": ("none", "ok", at(200))}
    assert run(spark, Unreadable(spark, place), 2) == {"quiet": ("none", "ok", at(200)), "busy": ("changes", "failed", None)}
    # a run of the quiet table alone
    ctx = SyncContext.under(spark, FileCatalog(spark, place), f"{place}/root")
    assert incremental_sync(ctx, TableSpec("c", "dbo.quiet", "ds", "quiet", ("id",)), DAY[3]).mode == "none"


def test_some_tables_run_up_to_the_watermark_of_all(spark, place):
    assert run(spark, FileCatalog(spark, place), 0, source_tables=["dbo.quiet"]) == {"quiet": ("snapshot", "ok", at(200))}


def test_checkpoint_that_no_log_has_reached_fails(spark, place):
    run(spark, FileCatalog(spark, place), 0)
    ctx = SyncContext.under(spark, FileCatalog(spark, place), f"{place}/root")
    ctx.checkpoints.commit("c.ds.quiet", at(201), DAY[1])
    assert run(spark, FileCatalog(spark, place), 2)["quiet"][1] == "failed"


def test_watermarks_rise_only(spark, tmp_path):
    log = WatermarkLog(spark, f"{tmp_path}/marks")
    assert log.current("a/b") is None
    assert [log.raise_to("a/b", at(n), DAY[0]) for n in (5, 3, 5, 9)] == [at(5), at(5), at(5), at(9)]
    assert log.current("a/b") == at(9) and log.current("other") is None
