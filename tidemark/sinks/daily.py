"""Summaries kept day by day, of which a refresh writes only the days it is given."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sinks.logs import RecordLog, unique_suffix

REFRESH = "tidemark_refresh"


class DailySummary:
    """A summary below one folder; ``schema`` includes its column of days.

    Every refresh writes new files and counts once its record is in the log, so
    readers never see half of one. A day's rows are those of the last refresh
    that covered it, even if that left the day without any. Refreshes of one
    summary must not overlap.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, day: str):
        self.spark, self.root, self.day = spark, root.rstrip("/"), day
        refresh = T.StructField(REFRESH, T.StringType())
        self.columns = schema.fieldNames()
        self.schema = T.StructType([*schema.fields, refresh])
        self.days_schema = T.StructType([schema[day], refresh])
        self.log = RecordLog(spark, f"{self.root}/log", T.StructType([refresh]))

    def refresh(self, days: DataFrame, summarize: Callable[[DataFrame], DataFrame]) -> None:
        """Replace ``days`` (a table of them; NULL is none) by what ``summarize`` makes of them."""
        refresh = unique_suffix()
        place = f"{self.root}/days/{REFRESH}={refresh}"
        days.select(self.day).dropna().distinct().write.parquet(place)
        rows = summarize(self.spark.read.schema(self.days_schema).parquet(place).select(self.day))
        rows = rows.repartition(self.day).withColumn(REFRESH, F.lit(refresh))
        rows.write.mode("append").partitionBy(REFRESH, self.day).parquet(f"{self.root}/rows")
        self.log.append_rows("refreshes", [(refresh,)])

    def read(self) -> DataFrame:
        days = self.spark.read.schema(self.days_schema).parquet(f"{self.root}/days")
        newest = days.join(self.log.read(), REFRESH, "left_semi").groupBy(self.day).agg(F.max(REFRESH).alias(REFRESH))
        rows = self.spark.read.schema(self.schema).parquet(f"{self.root}/rows")
        return rows.join(newest, [self.day, REFRESH], "left_semi").select(*self.columns)
