"""Apply a change table read as a stream to a replica, in micro-batches.

The stream is read with Structured Streaming (for example a Parquet folder
that export jobs add files to) and every micro-batch is merged by a
``foreachBatch`` function, run with ``trigger(availableNow=True)`` so a run
applies whatever is new and then stops.

A stream may deliver rows out of log order and may deliver a row twice, so
each micro-batch is merged position-aware (see
:func:`~tidemark.operators.merge.apply_newer_changes`): a key's change is
applied only when it is newer than the position the replica already holds for
that key, and deleted keys keep a tombstone with their delete position. The
final replica is then the same whatever the batch sizes or the order of arrival.

A stream leaves the table's checkpoint where it is. It may have delivered a
change and not yet an older one, so its newest position doesn't say up to where
the log has been applied. The next batch sync reads on from the checkpoint and
compares positions, too; stream and batch runs may alternate freely.

Exactly-once effect: the replica version is committed (with the micro-batch
id) inside ``foreachBatch``, before Spark records the batch in its stream
checkpoint. If Spark re-runs a batch after a failure, the writer finds that id
already committed and does nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.changes import clean_changes, drop_before_images, drop_end_lsn
from tidemark.operators.keys import resolve_key_columns
from tidemark.operators.profiling import flag_faults
from tidemark.plans.manifest import TableSpec
from tidemark.plans.sync import SyncContext, merge_batch, stage_batch


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


class ChangeBatchWriter:
    """The ``foreachBatch`` function that merges one micro-batch into a replica."""

    def __init__(
        self,
        ctx: SyncContext,
        spec: TableSpec,
        run_time: datetime | Callable[[], datetime] = utc_now,
        validate: bool = True,
        stream_id: str | None = None,
    ):
        self.ctx = ctx
        self.spec = spec
        self.run_time = run_time
        self.validate = validate
        self.stream_id = stream_id

    def _stream(self, batch: DataFrame) -> str | None:
        """Which stream a batch is of: Spark keeps the query's id in its checkpoint folder, so a restart keeps it too."""
        return self.stream_id or batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")

    def _time(self) -> datetime:
        return self.run_time() if callable(self.run_time) else self.run_time

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        ctx, spec = self.ctx, self.spec
        current = ctx.replicas.current(spec.table_id)
        if current is None:
            raise LookupError(f"{spec.table_id} has no replica; load it before streaming changes")
        stream = self._stream(batch)
        if current.stream_batch_id is not None and stream == current.stream_id and batch_id <= current.stream_batch_id:
            return
        run_time = self._time()
        raw = drop_end_lsn(drop_before_images(batch))
        if self.validate:
            raw = flag_faults(raw, resolve_key_columns(spec.primary_key, current.schema.fieldNames()))
        changes, _ = stage_batch(ctx, spec, clean_changes(raw, run_time))
        if changes is not None:
            merge_batch(ctx, spec, current, changes, run_time, current.last_lsn, compared=True, stream=(stream, batch_id))


def change_stream(spark, path: str, schema: T.StructType, max_files_per_trigger: int | None = None,
                  fmt: str = "parquet") -> DataFrame:
    """A streaming DataFrame over a folder of change files, oldest files first."""
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def start_change_stream(
    changes: DataFrame,
    writer: Callable[[DataFrame, int], None],
    checkpoint_location: str,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start the stream with ``availableNow``: it processes what is there and stops."""
    stream = changes.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint_location)
    if query_name:
        stream = stream.queryName(query_name)
    return stream.trigger(availableNow=True).start()


def stream_changes(
    ctx: SyncContext,
    spec: TableSpec,
    changes: DataFrame,
    checkpoint_location: str,
    run_time: datetime | Callable[[], datetime] = utc_now,
    timeout: float | None = None,
) -> StreamingQuery:
    """Apply everything new in a change stream to the replica, then stop.

    Returns the finished query; raises if the stream failed.
    """
    query = start_change_stream(changes, ChangeBatchWriter(ctx, spec, run_time), checkpoint_location)
    query.awaitTermination(timeout)
    if query.exception() is not None:
        raise RuntimeError(f"change stream failed: {query.exception()}")
    return query
