"""The newest log position that each connection has ever shown.

A run sees only the change tables that are active and readable at the time, so
the newest position among them can be older than an earlier run's. Tables that
were checkpointed then would seem to be ahead of the log. The recorded position
never falls: what was seen once stays the connection's watermark.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from tidemark.functions.positions import POSITION_DIGITS, require_position
from tidemark.sinks.logs import RecordLog

WATERMARK_SCHEMA = T.StructType(
    [
        T.StructField("connection_id", T.StringType()),
        T.StructField("high_lsn", T.StringType()),
        T.StructField("seen_at", T.TimestampNTZType()),
    ]
)


class WatermarkLog:
    """An append-only table of watermarks; every record's folder is named by its position."""

    def __init__(self, spark: SparkSession, root: str):
        self.log = RecordLog(spark, root, WATERMARK_SCHEMA)

    def current(self, connection_id: str) -> str | None:
        """The connection's highest recorded position, or None; only folder names are read."""
        newest = self.log.newest(connection_id)
        return newest.rpartition("/")[2][:POSITION_DIGITS] if newest else None

    def raise_to(self, connection_id: str, position: str, seen_at: datetime) -> str:
        """Record a position if it is news, and return the connection's watermark."""
        position, recorded = require_position(position), self.current(connection_id)
        if recorded is not None and recorded >= position:
            return recorded
        self.log.append_rows(connection_id, [(connection_id, position, seen_at)], tag=f"{position}-")
        return position
