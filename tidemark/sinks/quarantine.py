"""The side table of change rows that fail their checks, each stored row once.

Two syncs share their boundary position, a row without a position is in no
range, and a failed run is repeated: the same faulty row may be met again and
again. It is known by a digest of its columns and, among equal rows, by its
number, so a copy that is really new still counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.envelope import SYNC_TIME
from tidemark.operators.merge import q
from tidemark.operators.profiling import FAULTS
from tidemark.sinks.logs import path_exists, path_safe, unique_suffix

ROW_DIGEST = "tidemark_row_digest"
ROW_COPY = "tidemark_row_copy"


class QuarantineTable:
    """Faulty rows of one replica's source, in one folder for each run that found new ones."""

    def __init__(self, spark: SparkSession, root: str, table_id: str):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/_quarantine/{path_safe(table_id)}"

    def known(self) -> DataFrame:
        """Digest and number of every row that is here already."""
        schema = f"{ROW_DIGEST} string, {ROW_COPY} int"
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.path}/*")

    def add(self, faulty: DataFrame) -> tuple[int, str | None]:
        """Set aside the rows that aren't here yet; how many those are, and their folder."""
        own = [q(c) for c in faulty.columns if c not in (SYNC_TIME, FAULTS)]
        marked = faulty.withColumn(ROW_DIGEST, F.sha2(F.to_json(F.struct(*own)), 256))
        copies = Window.partitionBy(ROW_DIGEST).orderBy(ROW_DIGEST)
        marked = marked.withColumn(ROW_COPY, F.row_number().over(copies))
        new = marked.join(self.known(), [ROW_DIGEST, ROW_COPY], "left_anti")
        if new.isEmpty():
            return 0, None
        path = f"{self.path}/{unique_suffix()}"
        new.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(new.schema).parquet(path).count(), path
