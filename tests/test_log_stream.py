"""One stream over a stand-in database's log keeps several replicas current across restarts."""

import json
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tidemark.plans.manifest import TableSpec
from tidemark.plans.sync import SyncContext, incremental_sync
from tidemark.sources.catalog import JdbcCatalog, TableNotFoundError
from tidemark.streaming.log import stream_log

RAW = "id int, v string, ct_start_lsn binary, ct_seqval binary, ct_operation int, ct_update_mask binary"
DAY = [datetime(2024, 1, d) for d in range(1, 10)]


def at(n):
    return format(n, "020x")


class Database(JdbcCatalog):
    """Rows in a JSON file, so that the stream's own process sees them as it would see a database."""

    def __init__(self, spark, place):
        super().__init__(spark, {})
        self.place, self.asked = place, []

    def load(self):
        return json.loads(Path(self.place).read_text())

    def log(self, table, *changes):
        held = self.load() if Path(self.place).exists() else {"dbo.a": [], "dbo.b": []}
        held[table] += changes
        Path(self.place).write_text(json.dumps(held))

    def snapshot(self, source_table):
        self.bounds(source_table)
        return self.spark.createDataFrame([(1, "old"), (2, "old")], "id int, v string")

    def bounds(self, source_table):
        if source_table not in self.load():
            raise TableNotFoundError(source_table)
        return at(1), newest_in(self.place)()

    def change_range(self, source_table, lo, hi):
        self.asked.append((source_table, lo, hi))
        rows = [(k, v, bytearray(p.to_bytes(10, "big")), bytearray(10), op, bytearray(1)) for k, v, p, op in self.load()[source_table]]
        return self.spark.createDataFrame(rows, RAW).where(F.lower(F.hex("ct_start_lsn")).between(lo, hi))


def newest_in(place):
    # made here, since the stream's process can't import this file
    return lambda: format(max([1, *(c[2] for rows in json.loads(Path(place).read_text()).values() for c in rows)]), "020x")


def spec(name):
    return TableSpec("c", f"dbo.{name}", "ds", name, ("id",))


def test_replicas_follow_a_log_across_restarts(spark, tmp_path):
    place = str(tmp_path / "database.json")
    database = Database(spark, place)
    database.log("dbo.a", (1, "a1", 10, 4))
    database.log("dbo.b", (9, "gone", 20, 1))

    def run(day, *names):
        # a new context each time, as after a restart
        ctx = SyncContext.under(spark, database, str(tmp_path / "root"))
        stream_log(ctx, [spec(n) for n in names], newest_in(place), str(tmp_path / "stream"), run_time=DAY[day])
        return {n: {r["id"]: r["v"] for r in ctx.replicas.read(f"c.ds.{n}").collect()} for n in ("a", "b")}

    assert run(0, "a", "b") == {"a": {1: "old", 2: "old"}, "b": {1: "old", 2: "old"}}
    database.log("dbo.a", (3, "a3", 30, 2))
    database.log("dbo.b", (1, "b1", 31, 4))
    assert run(1, "a", "b") == {"a": {1: "old", 2: "old", 3: "a3"}, "b": {1: "b1", 2: "old"}}
    database.asked.clear()
    run(2, "a", "b")
    assert database.asked == []
    # a batch run between two runs of the stream
    database.log("dbo.a", (3, "a4", 40, 4))
    incremental_sync(SyncContext.under(spark, database, str(tmp_path / "root")), spec("a"), DAY[3])
    database.log("dbo.b", (5, "b5", 50, 2))
    with pytest.raises(Exception, match="missing"):
        run(4, "missing", "a", "b")
    assert run(5, "a", "b") == {"a": {1: "old", 2: "old", 3: "a4"}, "b": {1: "b1", 2: "old", 5: "b5"}}
    assert {lo for table, lo, _ in database.asked if table == "dbo.b"} == {at(31)}
