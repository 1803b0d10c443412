"""Structured Streaming: apply a change stream to a replica in micro-batches."""

from tidemark.streaming.changes import (
    ChangeBatchWriter,
    change_stream,
    start_change_stream,
    stream_changes,
)

__all__ = ["ChangeBatchWriter", "change_stream", "start_change_stream", "stream_changes"]
