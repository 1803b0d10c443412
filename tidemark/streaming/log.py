"""Keep a connection's replicas current from one stream over its database log.

A database hands out its changes by log position, not as files. So the stream's
offsets are log positions: its source only asks for the newest one, and each
micro-batch is the range that the log has grown by. Every table is then synced up
to the end of that range from its own checkpoint, by tasks that read the database
side by side. Spark keeps the positions in the stream's checkpoint folder, so a
restart goes on where the last run stopped; a range that is repeated finds the
tables' checkpoints at its end and does nothing. Batch runs may come between.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.positions import ZERO_POSITION, require_position
from tidemark.plans.manifest import TableSpec
from tidemark.plans.sync import SyncContext, sync_table
from tidemark.streaming.changes import start_change_stream, utc_now

SOURCE_NAME = "tidemark_log_positions"


class LogRange(InputPartition):
    def __init__(self, start: str, end: str):
        self.start, self.end = start, end


class LogPositionReader(DataSourceStreamReader):
    """One row for each stretch that the log has grown by: where it starts and ends."""

    def __init__(self, newest: Callable[[], str | None], start: str):
        self.newest, self.start = newest, start

    def initialOffset(self) -> dict:
        return {"position": self.start}

    def latestOffset(self) -> dict:
        return {"position": max(self.start, require_position(self.newest() or ZERO_POSITION))}

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        return [LogRange(start["position"], end["position"])]

    def read(self, partition: LogRange) -> Iterator[tuple[str, str]]:
        if partition.start < partition.end:
            yield partition.start, partition.end


def log_positions(spark: SparkSession, newest: Callable[[], str | None], start: str = ZERO_POSITION) -> DataFrame:
    """A streaming DataFrame ``from_lsn, to_lsn`` of a log's growth after the position ``start``.

    ``newest`` asks the source for its newest position. It runs in a process of
    its own, so it must open its own connection.
    """
    start = require_position(start)

    class LogPositions(DataSource):
        @classmethod
        def name(cls) -> str:
            return SOURCE_NAME

        def schema(self) -> str:
            return "from_lsn string, to_lsn string"

        def streamReader(self, schema) -> DataSourceStreamReader:
            return LogPositionReader(newest, start)

    spark.dataSource.register(LogPositions)
    return spark.readStream.format(SOURCE_NAME).load()


class TableSyncFailed(RuntimeError):
    """Some tables could not be synced up to a position of the log; the stream repeats it."""


def sync_to_position(ctx: SyncContext, specs: Sequence[TableSpec], run_time: datetime | Callable[[], datetime] = utc_now) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function that brings all tables up to the end of a stretch of the log.

    A failing table doesn't stop the others, but the micro-batch then fails, so
    the stream repeats it when it starts again.
    """

    def sync(stretches: DataFrame, batch_id: int) -> None:
        end = stretches.agg({"to_lsn": "max"}).first()[0]
        if end is None:
            return
        failed = []
        for spec in specs:
            try:
                checkpoint = ctx.checkpoints.current(spec.table_id)
                # a batch run may have been further on
                if checkpoint is None or checkpoint.last_lsn is None or checkpoint.last_lsn < end or not ctx.replicas.exists(spec.table_id):
                    sync_table(ctx, spec, run_time() if callable(run_time) else run_time, watermark=end)
            except Exception as exc:
                failed.append(f"{spec.table_id}: {type(exc).__name__}: {exc}")
        if failed:
            raise TableSyncFailed("; ".join(failed))

    return sync


def stream_log(
    ctx: SyncContext,
    specs: Sequence[TableSpec],
    newest: Callable[[], str | None],
    checkpoint_location: str,
    start: str = ZERO_POSITION,
    run_time: datetime | Callable[[], datetime] = utc_now,
    timeout: float | None = None,
) -> StreamingQuery:
    """Bring all tables up to the log's newest position, then stop; raises if a table failed."""
    query = start_change_stream(log_positions(ctx.spark, newest, start), sync_to_position(ctx, specs, run_time), checkpoint_location)
    query.awaitTermination(timeout)
    return query
