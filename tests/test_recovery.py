"""Nothing is lost when jobs and streams alternate, sources change while they are read, or writers compete."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tidemark.plans.manifest import TableSpec
from tidemark.plans.replicate import replicate_tables
from tidemark.plans.sync import CheckpointAheadError, SyncContext, catch_up_sync, incremental_sync, initial_load
from tidemark.sinks.replica import ReplicaStore, StaleWriterError
from tidemark.sinks.retention import unneeded_files
from tidemark.sources.catalog import FileCatalog, JdbcCatalog
from tidemark.state.checkpoints import read_checkpoints
from tidemark.streaming.changes import ChangeBatchWriter, change_stream, start_change_stream

RAW = "id int, v string, ct_start_lsn binary, ct_seqval binary, ct_operation int, ct_update_mask binary"
SPEC = TableSpec("c", "dbo.t", "ds", "t", ("id",))
DAY = [datetime(2024, 1, d) for d in range(1, 10)]


def at(n):
    return format(n, "020x")


def change(key, value, lsn, op, position=None):
    place = lsn.to_bytes(10, "big") if position is None else position
    return (key, value, bytearray(place) if place != "none" else None, bytearray(10), op, bytearray(b"\x01"))


class Source:
    """A source table in files, to which rows are added as a database would."""

    def __init__(self, spark, place, rows):
        self.spark, self.place = spark, place
        spark.createDataFrame(rows, "id int, v string").write.parquet(f"{place}/t.parquet")
        spark.createDataFrame([], RAW).write.parquet(f"{place}/dbo_t_ct.parquet")

    def log(self, *changes):
        self.spark.createDataFrame(list(changes), RAW).write.mode("append").parquet(f"{self.place}/dbo_t_ct.parquet")

    def context(self, root, **options):
        ctx = SyncContext.under(self.spark, FileCatalog(self.spark, str(self.place)), str(root))
        ctx.replicas.__dict__.update(options)
        return ctx


@pytest.fixture
def source(spark, tmp_path):
    return Source(spark, tmp_path / "tables", [(i, f"v{i}") for i in range(1, 7)])


def live(ctx):
    return {r["id"]: r["v"] for r in ctx.replicas.read(SPEC.table_id).collect()}


def stream(spark, ctx, inbox, checkpoint, *changes):
    spark.createDataFrame(list(changes), RAW).coalesce(1).write.mode("append").parquet(f"{inbox}/files")
    query = start_change_stream(change_stream(spark, f"{inbox}/files", spark.createDataFrame([], RAW).schema), ChangeBatchWriter(ctx, SPEC, DAY[5]), str(checkpoint))
    query.awaitTermination()
    assert query.exception() is None


def test_first_batch_of_a_new_stream_is_applied(spark, source, tmp_path):
    ctx = source.context(tmp_path / "root")
    initial_load(ctx, SPEC, DAY[0])
    stream(spark, ctx, tmp_path / "a", tmp_path / "ca", change(1, "first", 10, 4))
    stream(spark, ctx, tmp_path / "b", tmp_path / "cb", change(2, "second", 11, 4))
    assert live(ctx)[1] == "first" and live(ctx)[2] == "second"


def test_late_row_after_a_batch_sync_does_not_revive_a_deleted_key(spark, source, tmp_path):
    ctx = source.context(tmp_path / "root")
    initial_load(ctx, SPEC, DAY[0])
    source.log(change(3, "v3", 50, 1))
    incremental_sync(ctx, SPEC, DAY[1])
    stream(spark, ctx, tmp_path / "a", tmp_path / "ca", change(3, "late", 40, 4))
    assert 3 not in live(ctx)


def test_stream_goes_on_after_an_overlong_position(spark, source, tmp_path):
    ctx = source.context(tmp_path / "root")
    initial_load(ctx, SPEC, DAY[0])
    # a made-up fault: a position of 12 bytes
    stream(spark, ctx, tmp_path / "a", tmp_path / "ca", change(1, "bad", 0, 4, b"\xff" * 12), change(2, "good", 9, 4))
    stream(spark, ctx, tmp_path / "a", tmp_path / "ca", change(4, "next", 12, 4))
    assert live(ctx) == {1: "v1", 2: "good", 3: "v3", 4: "next", 5: "v5", 6: "v6"}
    # a stream doesn't know up to where the log is complete
    assert ctx.checkpoints.current(SPEC.table_id).last_lsn == at(0)


def test_batch_sync_brings_what_a_stream_has_not_delivered_yet(spark, source, tmp_path):
    ctx = source.context(tmp_path / "root")
    initial_load(ctx, SPEC, DAY[0])
    late, newest, gone = change(1, "late", 50, 4), change(2, "newest", 100, 4), change(3, "v3", 90, 1)
    stream(spark, ctx, tmp_path / "a", tmp_path / "ca", newest, gone)
    source.log(late, change(2, "older", 60, 4), change(3, "older", 61, 4), newest, gone)
    result = incremental_sync(ctx, SPEC, DAY[1])
    assert (result.mode, result.from_lsn, result.to_lsn) == ("changes", at(0), at(100))
    expected = {1: "late", 2: "newest", 4: "v4", 5: "v5", 6: "v6"}
    assert live(ctx) == expected
    stream(spark, ctx, tmp_path / "a", tmp_path / "ca", late, change(2, "older", 60, 4), change(3, "older", 61, 4))
    assert live(ctx) == expected
    assert incremental_sync(ctx, SPEC, DAY[2]).mode == "none"


def test_row_committed_while_a_load_starts_arrives_with_the_next_sync(spark, source, tmp_path):
    source.log(change(1, "v1", 10, 2))

    class Busy(FileCatalog):
        def snapshot(self, source_table):
            found = super().snapshot(source_table)
            source.log(change(7, "new", 20, 2))
            return found

    ctx = SyncContext.under(spark, Busy(spark, str(source.place)), str(tmp_path / "root"))
    initial_load(ctx, SPEC, DAY[0])
    assert 7 not in live(ctx) and ctx.checkpoints.current(SPEC.table_id).last_lsn == at(10)
    incremental_sync(ctx, SPEC, DAY[1])
    assert live(ctx)[7] == "new"


def test_one_change_rewrites_one_file(spark, source, tmp_path):
    ctx = source.context(tmp_path / "root", rows_per_file=2)
    first = initial_load(ctx, SPEC, DAY[0]).replica
    assert len(first.parts) >= 3 and len(first.dates()) == 1
    source.log(change(1, "changed", 10, 4))
    second = incremental_sync(ctx, SPEC, DAY[1]).replica
    assert len(set(first.parts) - set(second.parts)) == 1
    stream(spark, ctx, tmp_path / "a", tmp_path / "ca", change(6, "streamed", 20, 4))
    third = ctx.replicas.current(SPEC.table_id)
    assert len(set(second.parts) - set(third.parts)) == 1
    assert live(ctx) == {1: "changed", 2: "v2", 3: "v3", 4: "v4", 5: "v5", 6: "streamed"}


def test_missing_position_is_quarantined_and_a_column_named_faults_survives(spark, tmp_path):
    place = tmp_path / "tables"
    spark.createDataFrame([(1, "a")], "id int, faults string").write.parquet(f"{place}/t.parquet")
    # made-up rows, one without a position
    rows = [change(1, "b", 10, 4), change(2, "lost", 0, 2, "none")]
    spark.createDataFrame(rows, RAW.replace("v string", "faults string")).write.parquet(f"{place}/dbo_t_ct.parquet")
    ctx = SyncContext.under(spark, FileCatalog(spark, str(place)), str(tmp_path / "root"))
    initial_load(ctx, SPEC, DAY[0], replay_log=True)
    result = incremental_sync(ctx, SPEC, DAY[1])
    assert result.quarantined_rows == 1
    # each stored row is set aside once, but a further copy is a row of its own
    spark.createDataFrame([change(1, "c", 20, 4), rows[1]], RAW.replace("v string", "faults string")).write.mode("append").parquet(f"{place}/dbo_t_ct.parquet")
    assert incremental_sync(ctx, SPEC, DAY[2]).quarantined_rows == 1
    spark.createDataFrame([change(1, "b", 30, 4)], RAW.replace("v string", "faults string")).write.mode("append").parquet(f"{place}/dbo_t_ct.parquet")
    assert incremental_sync(ctx, SPEC, DAY[3]).quarantined_rows == 0
    assert [(r["id"], r["faults"]) for r in ctx.replicas.read(SPEC.table_id).collect()] == [(1, "b")]


def test_stale_writer_fails(spark, source, tmp_path):
    ctx = source.context(tmp_path / "root")
    initial_load(ctx, SPEC, DAY[0])
    other = ReplicaStore(spark, str(tmp_path / "root"))
    rows = other.read(SPEC.table_id).drop("sync_date")
    other.write(SPEC.table_id, rows, DAY[1])
    with pytest.raises(StaleWriterError):
        ctx.replicas.write(SPEC.table_id, rows, DAY[1])
    ctx.replicas.write(SPEC.table_id, rows, DAY[1])  # after reading the log again


def test_one_of_two_interleaved_writers_fails(spark, source, tmp_path):
    ctx, other = source.context(tmp_path / "root"), source.context(tmp_path / "root")
    initial_load(ctx, SPEC, DAY[0])
    rows = other.replicas.read(SPEC.table_id).drop("sync_date")
    append = ctx.replicas.log.append_first

    def overtaken(*args):
        # the other one commits when this one has written everything but its name
        other.replicas.write(SPEC.table_id, rows.where("id > 3"), DAY[1])
        return append(*args)

    ctx.replicas.log.append_first = overtaken
    with pytest.raises(StaleWriterError):
        ctx.replicas.write(SPEC.table_id, rows.where("id < 3"), DAY[1])
    assert set(live(source.context(tmp_path / "root"))) == {4, 5, 6}


def test_checkpoint_past_the_end_stops_a_catch_up(source, tmp_path):
    source.log(change(1, "x", 10, 4))
    ctx = source.context(tmp_path / "root")
    initial_load(ctx, SPEC, DAY[0], watermark=at(99))
    with pytest.raises(CheckpointAheadError):
        catch_up_sync(ctx, SPEC, DAY[1])


def test_position_with_a_line_break_is_none(spark):
    history = spark.createDataFrame([("t", 1, at(5) + "\n", DAY[0])], "table_id string, version long, last_lsn string, written_at timestamp")
    assert read_checkpoints(history).first()["last_lsn"] is None


def test_unneeded_files_leave_the_newest_version_readable(spark, source, tmp_path):
    ctx = source.context(tmp_path / "root", rows_per_file=2)
    initial_load(ctx, SPEC, DAY[0])
    source.log(change(1, "changed", 10, 4), change(2, "v2", 11, 1))
    version = incremental_sync(ctx, SPEC, DAY[1]).replica
    listed = [r["path"] for r in unneeded_files(ctx.replicas, keep_versions=1).collect()]
    needed = [p.file for p in version.parts]
    assert listed and not [p for p in listed if any(p.endswith(f) for f in needed) or "/tombstones/" in p]
    assert {r["kind"] for r in unneeded_files(ctx.replicas, keep_versions=1).collect()} == {"_staging", "replicas", "_replica_log"}
    assert "replicas" not in {r["kind"] for r in unneeded_files(ctx.replicas, keep_versions=2).collect()}


class Database(JdbcCatalog):
    """Stands in for a database: change ranges and bounds come from rows given by the test."""

    def __init__(self, spark, rows, changes, fails=False):
        super().__init__(spark, {})
        self.rows, self.log, self.fails = rows, changes, fails

    def read(self, name):
        return self.spark.createDataFrame(self.rows, "id int, v string")

    def bounds(self, source_table):
        if self.fails:
            raise ConnectionError("no answer")
        return at(1), at(max([1, *(int.from_bytes(c[2], "big") for c in self.log)]))

    def change_range(self, source_table, lo, hi):
        text = F.lower(F.hex("ct_start_lsn"))
        return self.spark.createDataFrame(self.log, RAW).where(text.between(lo, hi))


def test_each_connection_has_its_own_database(spark, tmp_path):
    manifest = spark.createDataFrame(
        [(c, "dbo.t", "ds", "t", ["id"], True) for c in ("a", "b", "down")],
        "connection_id string, source_table string, target_dataset string, target_table string, primary_key array<string>, active boolean",
    )
    a, b = Database(spark, [(1, "a1")], []), Database(spark, [(1, "b1")], [])
    catalogs = {"a": a, "b": b, "down": Database(spark, [(1, "x")], [], fails=True)}
    replicate_tables(spark, manifest, catalogs, str(tmp_path), DAY[0])
    a.log = [change(2, "a2", 10, 2)]
    report = {r["connection_id"]: r for r in replicate_tables(spark, manifest, catalogs, str(tmp_path), DAY[1]).collect()}
    assert {k: r["status"] for k, r in report.items()} == {"a": "ok", "b": "ok", "down": "failed"}
    assert "no answer" in report["down"]["error"]
    store = ReplicaStore(spark, str(tmp_path))
    values = {c: sorted(r["v"] for r in store.read(f"{c}.ds.t").collect()) for c in ("a", "b")}
    assert values == {"a": ["a1", "a2"], "b": ["b1"]}
