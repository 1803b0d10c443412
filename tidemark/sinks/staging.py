"""Staging of cleaned change rows before they are merged.

Staging materialises one run's cleaned range, so the source is read once even
though the merge uses the batch twice, and the lineage back to the source is
cut. The first batch of a run replaces the staging table and later batches
append to it: every run stages into its own new directory, which becomes the
table's content, so no earlier run's rows are visible and nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.profiling import FAULTS
from tidemark.sinks.logs import path_safe, unique_suffix


class StagingTable:
    """The staging table of one replica target."""

    def __init__(self, spark: SparkSession, root: str, table_id: str):
        self.spark = spark
        self.base = f"{root.rstrip('/')}/_staging/{path_safe(table_id)}"
        self.path: str | None = None
        self.schema = None
        self.batch_rows: list[int] = []
        self.observed: dict[str, int] = {}

    def stage(self, rows: DataFrame, first: bool) -> int:
        """Land a batch: ``first`` starts a new run's staging, otherwise append.

        Returns the number of rows written, observed during the write.
        """
        if first or self.path is None:
            self.path = f"{self.base}/{unique_suffix()}"
            self.schema = rows.schema
            self.batch_rows = []
            mode = "errorifexists"
        else:
            mode = "append"
            rows = rows.select(*self.schema.fieldNames())
        observed = Observation("staged_rows_" + self.path.rsplit("/", 1)[-1] + f"_{len(self.batch_rows)}")
        metrics = [F.count(F.lit(1)).alias("rows")]
        sound = F.lit(True)
        if FAULTS in rows.columns:
            sound = F.size(FAULTS) == 0
            metrics.append(F.count(F.when(~sound, 1)).alias("faulty"))
        if "cdc_start_lsn" in rows.columns:
            metrics.append(F.max(F.when(sound, F.col("cdc_start_lsn"))).alias("max_lsn"))
        rows.observe(observed, *metrics).write.mode(mode).parquet(self.path)
        values = observed.get
        count = int(values.get("rows", 0))
        self.observed = {k: (v if k == "max_lsn" else int(v or 0)) for k, v in values.items()}
        self.batch_rows.append(count)
        return count

    def read(self) -> DataFrame:
        if self.path is None:
            raise LookupError("nothing staged in this run")
        return self.spark.read.schema(self.schema).parquet(self.path)


def stage_changes(staging: StagingTable, rows: DataFrame, append: bool = False) -> int:
    """Write cleaned rows to staging; the first batch replaces, later ones append."""
    return staging.stage(rows, first=not append)
