"""Replica files stay cut by ranges of keys, and merges read only those that can hold their keys."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.plans.manifest import TableSpec
from tidemark.plans.sync import SyncContext, incremental_sync, initial_load
from tidemark.sinks.key_ranges import comparable, from_text, key_ranges, order, overlapping, to_text
from tidemark.sources.catalog import FileCatalog

SPEC = TableSpec("c", "dbo.t", "ds", "t", ("id",))
START = datetime(2024, 1, 1)


@pytest.fixture
def shuffled_joins(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_neighbouring_keys_stay_in_few_files(spark, tmp_path, shuffled_joins):
    spark.range(20_000).selectExpr("id", "'old' v").write.parquet(f"{tmp_path}/t.parquet")
    position = "cast(lpad(hex({}), 20, '0') as string)"
    log = spark.range(3 * 400).selectExpr(
        "(id * 7919) % 20000 id", "concat('new', id div 400) v", f"unhex({position.format('id + 1')}) ct_start_lsn",
        f"unhex({position.format(0)}) ct_seqval", "4 ct_operation", "unhex('01') ct_update_mask")
    log.write.parquet(f"{tmp_path}/dbo_t_ct.parquet")
    ctx = SyncContext.under(spark, FileCatalog(spark, str(tmp_path)), f"{tmp_path}/root")
    ctx.replicas.rows_per_file = 2_000
    initial_load(ctx, SPEC, START, replay_log=True)
    neighbours = spark.range(7_000, 7_100)
    neighbours.write.parquet(f"{tmp_path}/neighbours")
    neighbours = spark.read.parquet(f"{tmp_path}/neighbours")
    for number in range(1, 4):
        incremental_sync(ctx, SPEC, START + timedelta(hours=number), watermark=format(400 * number, "020x"))
        version = ctx.replicas.current(SPEC.table_id)
        assert len(ctx.replicas.touched_parts(version, ["id"], neighbours)) <= 2
        assert len(ctx.replicas._possible_parts(version, ["id"], neighbours)) <= 3 < len(version.parts)
    replica = ctx.replicas.read(SPEC.table_id)
    assert replica.count() == replica.select("id").distinct().count() == 20_000
    assert replica.where("v <> 'old'").count() == log.select("id").distinct().count()


def test_ranges_of_composite_keys(spark):
    schema = T.StructType.fromDDL("area string, at timestamp_ntz, price decimal(9,2), day date, seat int")
    keys = schema.fieldNames()
    assert comparable(schema, keys) and not comparable(schema, []) and not comparable(T.StructType.fromDDL("x double"), ["x"])
    rows = [("ä", START + timedelta(minutes=i), Decimal("1.50"), START.date(), i) for i in range(50)]
    rows += [("z", None, Decimal(i), None, i) for i in range(50)] + [(None, None, None, None, None)]
    ranges = key_ranges(spark.createDataFrame(rows + rows, schema).repartition(3), keys, 202)
    assert len(ranges) == 101 and all(a == b for a, b in ranges)
    assert [r[0] for r in ranges] == sorted(rows, key=order)
    assert all(from_text(to_text(row), schema, keys) == row for row in rows)
    few = key_ranges(spark.range(100_000).select(F.col("id").alias("seat")), ["seat"], 100_000)
    assert len(few) < 3000 and few[0][0] == (0,) and few[-1][1] == (99_999,)


def test_overlaps():
    ranges = [((1,), (3,)), ((7,), (7,)), ((10,), (20,))]
    assert [overlapping(ranges, (a,), (b,)) for a, b in ((0, 0), (0, 1), (4, 6), (4, 7), (8, 9), (12, 13), (21, 30), (0, 99))] == [False, True, False, True, False, True, False, True]
    assert not overlapping([], (1,), (2,))
