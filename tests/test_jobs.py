"""Checkpoints, run planning and the single- and multi-table jobs on small tables written by the test."""

from datetime import datetime

import pytest
from pyspark.sql import types as T

from tidemark.plans.pending import pending_ranges
from tidemark.plans.replicate import ReplicationFailed, raise_if_failed, replicate_tables
from tidemark.plans.sync import CheckpointAheadError, SyncContext, catch_up_sync, incremental_sync, initial_load
from tidemark.plans.manifest import TableSpec
from tidemark.sources.catalog import FileCatalog
from tidemark.sources.scans import high_watermark, low_watermark
from tidemark.state.checkpoints import CheckpointLog, read_checkpoints

T0 = datetime(2024, 2, 1)
T1 = datetime(2024, 2, 2)
T2 = datetime(2024, 2, 3)

RAW = T.StructType(
    [
        T.StructField("ID", T.IntegerType()),
        T.StructField("v", T.StringType()),
        T.StructField("ct_start_lsn", T.BinaryType()),
        T.StructField("ct_end_lsn", T.BinaryType()),
        T.StructField("ct_seqval", T.BinaryType()),
        T.StructField("ct_operation", T.IntegerType()),
        T.StructField("ct_update_mask", T.BinaryType()),
    ]
)


def b(n: int) -> bytearray:
    return bytearray(n.to_bytes(10, "big"))


def change(id_, v, lsn, seq, op):
    return (id_, v, b(lsn), None, b(seq), op, bytearray(b"\x03"))


ITEMS = [(1, "a"), (2, "b"), (3, "c")]
ITEM_CHANGES = [
    change(1, "a1", 100, 1, 4), change(1, "a", 100, 1, 3),
    change(2, "b", 110, 1, 1),
    change(4, "d", 120, 1, 2),
    change(4, "d", 120, 1, 2),
    change(3, "c1", 130, 1, 4), change(3, "c2", 130, 2, 4),
]

MANIFEST = T.StructType(
    [
        T.StructField("connection_id", T.StringType()),
        T.StructField("source_table", T.StringType()),
        T.StructField("target_dataset", T.StringType()),
        T.StructField("target_table", T.StringType()),
        T.StructField("primary_key", T.ArrayType(T.StringType())),
        T.StructField("active", T.BooleanType()),
    ]
)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("tables")
    spark.createDataFrame(ITEMS, "ID int, v string").write.parquet(str(root / "items.parquet"))
    spark.createDataFrame(ITEM_CHANGES, RAW).write.parquet(str(root / "dbo_items_ct.parquet"))
    spark.createDataFrame([], "ID int, v string").write.parquet(str(root / "empty.parquet"))
    spark.createDataFrame([(7, "x")], "ID int, v string").write.parquet(str(root / "plain.parquet"))
    manifest = [
        ("c1", "dbo.items", "ds", "items", ["id"], True),
        ("c2", "dbo.items", "ds", "items", ["ID"], None),
        ("c1", "dbo.empty", "ds", "empty", ["id"], True),
        ("c1", "dbo.plain", "ds", "plain", ["id"], True),
        ("c1", "dbo.missing", "ds", "missing", ["id"], True),
        ("c1", "dbo.items", "ds", "badkey", ["nope"], True),
        ("c1", "dbo.items", "ds", "off", ["id"], False),
        ("c1", "dbo.items", "ds", "items", ["id"], True),
    ]
    spark.createDataFrame(manifest, MANIFEST).write.parquet(str(root / "sync_manifest.parquet"))
    return FileCatalog(spark, str(root))


def spec(table="items", source="dbo.items", connection="c1"):
    return TableSpec(connection, source, "ds", table, ("id",))


def context(spark, tables, tmp_path):
    return SyncContext.under(spark, tables, str(tmp_path / "root"))


def live(ctx, table_id="c1.ds.items"):
    return {r["ID"]: r["v"] for r in ctx.replicas.read(table_id).collect()}


def test_initial_load_checkpoints_the_watermark(spark, tables, tmp_path):
    ctx = context(spark, tables, tmp_path)
    result = initial_load(ctx, spec(), T0)
    assert result.mode == "snapshot" and result.rows == 3
    assert ctx.checkpoints.current("c1.ds.items").last_lsn == format(130, "020x")
    assert live(ctx) == {1: "a", 2: "b", 3: "c"}
    replica = ctx.replicas.read("c1.ds.items")
    assert [r["sync_date"] for r in replica.select("sync_date").distinct().collect()] == [T0.date()]


def test_empty_source_gives_an_empty_typed_replica(spark, tables, tmp_path):
    ctx = context(spark, tables, tmp_path)
    initial_load(ctx, spec("empty", "dbo.empty"), T0)
    replica = SyncContext.under(spark, tables, str(tmp_path / "root")).replicas.read("c1.ds.empty")
    assert replica.count() == 0
    assert replica.schema["ID"].dataType == T.IntegerType() and "sync_date" in replica.columns


def test_replay_from_the_low_watermark_and_then_nothing_to_do(spark, tables, tmp_path):
    ctx = context(spark, tables, tmp_path)
    initial_load(ctx, spec(), T0, replay_log=True)
    first = incremental_sync(ctx, spec(), T1)
    assert first.mode == "changes" and first.from_lsn == "0" * 20
    assert live(ctx) == {1: "a1", 3: "c2", 4: "d"}
    version = ctx.replicas.current("c1.ds.items").version
    again = incremental_sync(ctx, spec(), T2)
    assert again.mode == "none"
    assert ctx.replicas.current("c1.ds.items").version == version


def test_unreadable_checkpoint_replays_from_the_oldest_position(spark, tables, tmp_path):
    ctx = context(spark, tables, tmp_path)
    initial_load(ctx, spec(), T0)
    history = spark.createDataFrame([("c1.ds.items", 9, "0x" + "0" * 20, T0)],
                                    "table_id string, version bigint, last_lsn string, written_at timestamp_ntz")
    ctx.checkpoints.seed(history)
    result = incremental_sync(ctx, spec(), T1)
    assert result.from_lsn == format(100, "020x")
    assert live(ctx) == {1: "a1", 3: "c2", 4: "d"}
    assert ctx.checkpoints.current("c1.ds.items").version == 10


def test_watermark_past_the_table_only_advances_the_checkpoint(spark, tables, tmp_path):
    ctx = context(spark, tables, tmp_path)
    initial_load(ctx, spec(), T0, watermark=format(140, "020x"))
    version = ctx.replicas.current("c1.ds.items").version
    result = incremental_sync(ctx, spec(), T1, watermark=format(500, "020x"))
    assert result.staged_rows == 0
    ctx2 = SyncContext.under(spark, tables, str(tmp_path / "root"))
    assert ctx2.checkpoints.current("c1.ds.items").last_lsn == format(500, "020x")
    assert ctx2.replicas.current("c1.ds.items").version == version


def test_checkpoint_ahead_of_the_log_fails(spark, tables, tmp_path):
    ctx = context(spark, tables, tmp_path)
    initial_load(ctx, spec(), T0, watermark=format(999, "020x"))
    with pytest.raises(CheckpointAheadError):
        incremental_sync(ctx, spec(), T1)


def test_failure_before_the_checkpoint_converges_on_rerun(spark, tables, tmp_path):
    class Failing(CheckpointLog):
        def commit(self, *args, **kwargs):
            raise RuntimeError("made-up failure for the test")

    ctx = context(spark, tables, tmp_path)
    initial_load(ctx, spec(), T0, replay_log=True)
    failing = SyncContext(spark, tables, ctx.replicas, Failing(spark, ctx.checkpoints.root), ctx.staging_root)
    with pytest.raises(RuntimeError):
        incremental_sync(failing, spec(), T1)
    assert ctx.checkpoints.current("c1.ds.items").last_lsn == "0" * 20
    incremental_sync(ctx, spec(), T2)
    assert live(ctx) == {1: "a1", 3: "c2", 4: "d"}
    times = {r["ID"]: r["sync_time"] for r in ctx.replicas.read("c1.ds.items").collect()}
    assert times[1] == T2


def test_catch_up_in_ranges_equals_one_range(spark, tables, tmp_path):
    ctx = context(spark, tables, tmp_path)
    initial_load(ctx, spec(), T0, replay_log=True)
    results = catch_up_sync(ctx, spec(), T1, bounds=[format(105, "020x"), format(120, "020x"), format(130, "020x")])
    assert [r.to_lsn for r in results] == [format(n, "020x") for n in (105, 120, 130)]
    assert [r.from_lsn for r in results][1:] == [format(105, "020x"), format(120, "020x")]
    assert live(ctx) == {1: "a1", 3: "c2", 4: "d"}


def test_read_checkpoints_on_dirty_history(spark):
    rows = [
        ("t1", 1, "7ffc8f04f28b9b000000", datetime(2026, 3, 8, 2)),
        ("t1", 2, "7FFCA22B27FB30000000", datetime(2026, 3, 9, 2)),
        ("t2", 3, None, datetime(2026, 3, 10, 2, 33)),
        ("t2", 3, "7ffcb6a1213d87000000", datetime(2026, 3, 10, 2, 32)),
        ("t3", 1, "0x7ffcf29c78d954000000", datetime(2026, 3, 13)),
        ("t4", 1, "7ffd6c018bff6500", datetime(2026, 3, 19)),
        ("t5", 4, "not-a-position", datetime(2026, 3, 11)),
        ("t6", 9, "7ffd2ed04d76f4000000", datetime(2026, 3, 16)),
        ("t6", 9, "7ffd2ed04d76f4000000", datetime(2026, 3, 16)),
    ]
    history = spark.createDataFrame(rows, "table_id string, version bigint, last_lsn string, written_at timestamp_ntz")
    got = {r["table_id"]: (r["version"], r["last_lsn"]) for r in read_checkpoints(history).collect()}
    assert got == {
        "t1": (2, "7ffca22b27fb30000000"),
        "t2": (3, None),
        "t3": (1, None),
        "t4": (1, None),
        "t5": (4, None),
        "t6": (9, "7ffd2ed04d76f4000000"),
    }


def test_pending_ranges_cases(spark, tables):
    manifest = tables.read("sync_manifest")
    high = format(130, "020x")
    history = spark.createDataFrame(
        [("c1.ds.items", 1, high, T0), ("c2.ds.items", 1, format(140, "020x"), T0),
         ("c1.ds.plain", 1, "0" * 20, T0), ("c1.ds.badkey", 1, None, T0)],
        "table_id string, version bigint, last_lsn string, written_at timestamp_ntz",
    )
    names = ["dbo.items", "dbo.empty", "dbo.plain", "dbo.missing"]
    plan = pending_ranges(manifest, history, high_watermark(spark, tables, manifest),
                          low_watermark(spark, tables, names))
    got = {r["target_table"] + "@" + r["connection_id"]: (r["action"], r["from_lsn"], r["to_lsn"])
           for r in plan.collect()}
    assert got["items@c1"] == ("none", high, high)
    assert got["items@c2"] == ("failed", None, None)
    assert got["plain@c1"] == ("failed", None, None)
    assert got["badkey@c1"] == ("changes", format(100, "020x"), high)
    assert got["empty@c1"] == ("snapshot", None, high)
    assert got["missing@c1"] == ("snapshot", None, high)
    assert "off@c1" not in got and len(got) == 6


def test_replicate_tables_reports_and_continues(spark, tables, tmp_path):
    report = replicate_tables(spark, tables.read("sync_manifest"), tables, str(tmp_path / "multi"), T0)
    got = {(r["connection_id"], r["target_table"]): r for r in report.collect()}
    assert set(got) == {("c1", "items"), ("c2", "items"), ("c1", "empty"), ("c1", "plain"),
                        ("c1", "missing"), ("c1", "badkey")}
    assert got[("c1", "items")]["status"] == "ok" and got[("c1", "items")]["rows"] == 3
    assert got[("c2", "items")]["status"] == "ok" and got[("c2", "items")]["to_lsn"] == format(130, "020x")
    assert got[("c1", "plain")]["status"] == "ok" and got[("c1", "plain")]["rows"] == 1
    assert got[("c1", "empty")]["rows"] == 0
    for failed in (("c1", "missing"), ("c1", "badkey")):
        assert got[failed]["status"] == "failed" and got[failed]["error"] and got[failed]["rows"] is None
    with pytest.raises(ReplicationFailed):
        raise_if_failed(report)
    ctx = SyncContext.under(spark, tables, str(tmp_path / "multi"))
    assert ctx.checkpoints.current("c1.ds.items").version == 1
    assert ctx.checkpoints.current("c2.ds.items").version == 1
    second = replicate_tables(spark, tables.read("sync_manifest"), tables, str(tmp_path / "multi"), T1,
                              connection_id="c2")
    rows = second.collect()
    assert [(r["connection_id"], r["mode"], r["status"]) for r in rows] == [("c2", "none", "ok")]


def test_faulty_change_rows_are_quarantined(spark, tmp_path):
    root = tmp_path / "faulty"
    spark.createDataFrame(ITEMS, "ID int, v string").write.parquet(str(root / "items.parquet"))
    # made-up faults: a NULL key, an unknown operation and an 11-byte position inside the range
    rows = ITEM_CHANGES + [change(None, "n", 125, 1, 2), change(5, "e", 126, 1, 9),
                           (6, "f", bytearray(b"\x00" * 9 + b"\x7f\x01"), None, b(1), 2, bytearray(b"\x03"))]
    spark.createDataFrame(rows, RAW).write.parquet(str(root / "dbo_items_ct.parquet"))
    ctx = SyncContext.under(spark, FileCatalog(spark, str(root)), str(tmp_path / "root"))
    initial_load(ctx, spec(), T0, replay_log=True)
    result = incremental_sync(ctx, spec(), T1)
    assert result.quarantined_rows == 3
    assert live(ctx) == {1: "a1", 3: "c2", 4: "d"}
    quarantined = {r["ID"]: sorted(r["tidemark_faults"]) for r in spark.read.parquet(result.quarantine_path).collect()}
    assert quarantined == {None: ["null_key"], 5: ["bad_operation"], 6: ["bad_position"]}


def test_sync_rewrites_only_touched_date_partitions(spark, tmp_path):
    root = tmp_path / "parts"
    spark.createDataFrame(ITEMS, "ID int, v string").write.parquet(str(root / "items.parquet"))
    rows = [change(1, "a1", 100, 1, 4), change(1, "a2", 120, 1, 4), change(5, "e", 121, 1, 2)]
    spark.createDataFrame(rows, RAW).write.parquet(str(root / "dbo_items_ct.parquet"))
    ctx = SyncContext.under(spark, FileCatalog(spark, str(root)), str(tmp_path / "root"))
    initial_load(ctx, spec(), T0, replay_log=True)
    incremental_sync(ctx, spec(), T1, watermark=format(110, "020x"))
    second = ctx.replicas.current("c1.ds.items")
    assert second.dates() == {T0.date().isoformat(), T1.date().isoformat()}
    incremental_sync(ctx, spec(), T2)
    third = ctx.replicas.current("c1.ds.items")
    old_part = [p for p in second.parts if p.date == T0.date().isoformat()]
    assert old_part and old_part[0] in third.parts
    assert live(ctx) == {1: "a2", 2: "b", 3: "c", 5: "e"}
    assert third.rows == 4
    by_date = {r["sync_date"].isoformat(): r["n"] for r in
               ctx.replicas.read("c1.ds.items").groupBy("sync_date").agg({"*": "count"}).withColumnRenamed(
                   "count(1)", "n").collect()}
    assert by_date == {T0.date().isoformat(): 2, T2.date().isoformat(): 2}


def test_checkpoint_behind_a_retention_bound_fails(spark, tables, tmp_path):
    from tidemark.plans.sync import CheckpointBehindRetentionError

    retained = FileCatalog(spark, tables.root, retention_bounded=True)
    ctx = SyncContext.under(spark, retained, str(tmp_path / "behind"))
    initial_load(ctx, spec(), T0, watermark=format(50, "020x"))
    with pytest.raises(CheckpointBehindRetentionError):
        incremental_sync(ctx, spec(), T1)
    replayed = SyncContext.under(spark, retained, str(tmp_path / "replayed"))
    assert initial_load(replayed, spec(), T0, replay_log=True).to_lsn == format(100, "020x")
    incremental_sync(replayed, spec(), T1)
    assert live(replayed) == {1: "a1", 3: "c2", 4: "d"}
