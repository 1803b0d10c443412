"""A change stream arriving out of order, with a replayed file and restarts, ends in the batch result."""

from datetime import datetime

from pyspark.sql import types as T

from tidemark.plans.manifest import TableSpec
from tidemark.plans.sync import SyncContext, initial_load
from tidemark.sources.catalog import FileCatalog
from tidemark.streaming.changes import ChangeBatchWriter, change_stream, start_change_stream

RAW = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("v", T.StringType()),
        T.StructField("ct_start_lsn", T.BinaryType()),
        T.StructField("ct_seqval", T.BinaryType()),
        T.StructField("ct_operation", T.IntegerType()),
        T.StructField("ct_update_mask", T.BinaryType()),
    ]
)


def change(id_, v, lsn, op):
    return (id_, v, bytearray(lsn.to_bytes(10, "big")), bytearray(10), op, bytearray(b"\x01"))


FILES = [
    [change(1, "a2", 20, 4), change(3, "c1", 21, 2)],
    [change(1, "a1", 10, 4), change(2, "b", 11, 1)],          # late: older than the first file
    [change(3, "c1", 21, 2), change(4, "d", 30, 2)],          # replays a row already applied
    [change(4, "d", 29, 1), change(2, "b0", 5, 2)],           # late delete and a late insert of a deleted key
    [change(5, "e", 40, 2), change(5, "e", 41, 1), change(6, "f", 42, 4)],
]


def test_stream_with_late_rows_replays_and_restarts(spark, tmp_path):
    tables = tmp_path / "tables"
    spark.createDataFrame([(1, "a"), (2, "b"), (7, "g")], "id int, v string").write.parquet(str(tables / "t.parquet"))
    spark.createDataFrame([], RAW).write.parquet(str(tables / "dbo_t_ct.parquet"))
    catalog = FileCatalog(spark, str(tables))
    spec = TableSpec("c", "dbo.t", "ds", "t", ("id",))
    ctx = SyncContext.under(spark, catalog, str(tmp_path / "root"))
    initial_load(ctx, spec, datetime(2024, 1, 1))
    inbox, checkpoint = tmp_path / "inbox", str(tmp_path / "stream-checkpoint")
    writer = ChangeBatchWriter(ctx, spec, datetime(2024, 1, 2))
    for start, stop in ((0, 2), (2, 4), (4, 5)):
        for i in range(start, stop):
            spark.createDataFrame(FILES[i], RAW).coalesce(1).write.parquet(str(inbox / f"{i:03d}"))
        query = start_change_stream(change_stream(spark, f"{inbox}/*", RAW, 1), writer, checkpoint)
        query.awaitTermination()
        assert query.exception() is None
    final = {r["id"]: r["v"] for r in ctx.replicas.read(spec.table_id).collect()}
    assert final == {1: "a2", 3: "c1", 4: "d", 6: "f", 7: "g"}
    committed = ctx.replicas.current(spec.table_id).stream_batch_id
    assert committed == len(FILES) - 1
