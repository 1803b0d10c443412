"""Checkpoints: the last synced log position of every replicated table.

The checkpoint table is a history. Every commit appends a row with the next
version of its table; nothing is rewritten, so earlier positions stay
auditable. The current checkpoint of a table is its newest row (highest
version, then latest ``written_at``). Its position is used only if it is 20 hex
digits; anything else counts as no checkpoint, and an older readable value
never stands in for an unreadable newer one.

``table_id`` is ``connection.dataset.table``, so one table name replicated from
two connections keeps two checkpoints.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.positions import canonical_position, require_position
from tidemark.sinks.logs import RecordLog

CHECKPOINT_SCHEMA = T.StructType(
    [
        T.StructField("table_id", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("last_lsn", T.StringType()),
        T.StructField("written_at", T.TimestampNTZType()),
        T.StructField("data_path", T.StringType()),
        T.StructField("replica_version", T.LongType()),
        T.StructField("stream_batch_id", T.LongType()),
    ]
)

HISTORY_COLUMNS = ("table_id", "version", "last_lsn", "written_at")

# Folder of the log holding imported history rows of any table.
IMPORTED = "imported"


def read_checkpoints(history: DataFrame) -> DataFrame:
    """Current checkpoint per table: ``table_id, version, last_lsn``.

    ``last_lsn`` is the newest row's value in lower case when it is 20 hex
    digits in either case, else NULL. Exact copies of a row count once.
    """
    newest = Window.partitionBy("table_id").orderBy(
        F.col("version").desc_nulls_last(),
        F.col("written_at").desc_nulls_last(),
        F.col("last_lsn").desc_nulls_last(),
    )
    return (
        history.select("table_id", "version", "last_lsn", "written_at")
        .withColumn("__rank", F.row_number().over(newest))
        .where(F.col("__rank") == 1)
        .select("table_id", "version", canonical_position("last_lsn").alias("last_lsn"))
    )


@dataclass(frozen=True)
class Checkpoint:
    table_id: str
    version: int
    last_lsn: str | None


class CheckpointLog:
    """An append-only checkpoint table under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = RecordLog(spark, self.root, CHECKPOINT_SCHEMA)
        self._state: dict[str, tuple[Checkpoint | None, int]] = {}

    def history(self) -> DataFrame:
        return self.log.read()

    def seed(self, history: DataFrame) -> None:
        """Import an existing checkpoint history (for example from an older deployment).

        Rows are kept as they are, copies included; columns the history lacks
        are NULL.
        """
        types = {f.name: f.dataType for f in CHECKPOINT_SCHEMA.fields}
        rows = history.select(
            *[
                (F.col(n) if n in history.columns else F.lit(None)).cast(t).alias(n)
                for n, t in types.items()
            ]
        )
        self.log.append(IMPORTED, rows, tag="seed-")
        self._state.clear()

    def _load(self, table_id: str) -> tuple[Checkpoint | None, int]:
        """(current checkpoint, highest version) of a table, read once per log object.

        A table has one writer at a time, so what this object commits keeps
        the cached state exact.
        """
        if table_id not in self._state:
            newest = F.struct(
                F.col("version").isNotNull(), "version", F.col("written_at").isNotNull(), "written_at",
                F.col("last_lsn").isNotNull(), "last_lsn",
            )
            row = (
                self.log.read(table_id, also=(IMPORTED,))
                .where(F.col("table_id") == table_id)
                .agg(
                    F.count(F.lit(1)).alias("n"),
                    F.max("version").alias("top"),
                    F.max_by(F.struct("version", "last_lsn"), newest).alias("newest"),
                )
                .select("n", "top", "newest.version", canonical_position("newest.last_lsn").alias("last_lsn"))
                .first()
            )
            if row is None or row["n"] == 0:
                self._state[table_id] = (None, 0)
            else:
                current = Checkpoint(table_id, row["version"], row["last_lsn"])
                self._state[table_id] = (current, int(row["top"]) if row["top"] is not None else 0)
        return self._state[table_id]

    def current(self, table_id: str) -> Checkpoint | None:
        """The table's current checkpoint, or None if it has never been checkpointed."""
        return self._load(table_id)[0]

    def commit(
        self,
        table_id: str,
        last_lsn: str,
        written_at: datetime,
        data_path: str | None = None,
        stream_batch_id: int | None = None,
        replica_version: int | None = None,
    ) -> Checkpoint:
        """Append the next version of a table's checkpoint, with the replica version that it stands for.

        Call only after the data the position stands for has been committed.
        """
        lsn = require_position(last_lsn)
        version = self._load(table_id)[1] + 1
        self.log.append_rows(
            table_id, [(table_id, version, lsn, written_at, data_path, replica_version, stream_batch_id)], tag=f"v{version:012d}-"
        )
        committed = Checkpoint(table_id, version, lsn)
        self._state[table_id] = (committed, version)
        return committed
