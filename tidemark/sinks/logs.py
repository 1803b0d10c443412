"""Append-only logs of small commit records, stored as Parquet.

Each record is written by its own Spark job into its own new directory, so two
tables committing at once never share a temporary output folder, and nothing
is ever rewritten or deleted. Readers list all records with one glob.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from datetime import datetime, timezone
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


def path_safe(name: str) -> str:
    """A file-name-safe form of a table id; unsafe names get a short hash suffix."""
    safe = re.sub(r"[^A-Za-z0-9._-]", "_", name)
    if safe != name:
        safe += "-" + hashlib.sha1(name.encode("utf-8")).hexdigest()[:8]
    return safe


def path_exists(spark: SparkSession, path: str) -> bool:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def move_to_free_name(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a folder, or leave it and return False if the new name is taken.

    This is one step where the file system renames in one step, as HDFS does.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    place = jvm.org.apache.hadoop.fs.Path(target)
    place.getFileSystem(conf).mkdirs(place.getParent())
    options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        jvm.org.apache.hadoop.fs.FileContext.getFileContext(place.toUri(), conf).rename(jvm.org.apache.hadoop.fs.Path(source), place, options)
    except Py4JJavaError as exc:
        if path_exists(spark, target):
            return False
        raise exc
    return True


def unique_suffix() -> str:
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


class RecordLog:
    """Records grouped by a table id, one directory per appended batch of records."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def read(self, table_id: str | None = None, also: tuple[str, ...] = ()) -> DataFrame:
        """Records of one table (plus the named extra folders), or of all tables."""
        if not table_id:
            return self.read_pattern(f"{self.root}/*/*")
        folders = [path_safe(table_id), *also]
        # one glob over all folders: it matches whichever of them exist
        choice = folders[0] if len(folders) == 1 else "{" + ",".join(folders) + "}"
        return self.read_pattern(f"{self.root}/{choice}/*")

    def read_pattern(self, pattern: str) -> DataFrame:
        try:
            return self.spark.read.schema(self.schema).parquet(pattern)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                return self.spark.createDataFrame([], self.schema)
            raise

    def newest(self, table_id: str) -> str | None:
        """The last folder, by name, that a finished write left for a table; only names are listed."""
        jvm = self.spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{path_safe(table_id)}")
        files = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not files.exists(folder):
            return None
        names = sorted((s.getPath().getName() for s in files.listStatus(folder) if s.isDirectory()), reverse=True)
        done = (n for n in names if files.exists(jvm.org.apache.hadoop.fs.Path(folder, f"{n}/_SUCCESS")))
        return next((f"{self.root}/{path_safe(table_id)}/{n}" for n in done), None)

    def append(self, table_id: str, rows: DataFrame, tag: str = "") -> str:
        path = f"{self.root}/{path_safe(table_id)}/{tag}{unique_suffix()}"
        rows.select(*[f.name for f in self.schema.fields]).write.mode("errorifexists").parquet(path)
        return path

    def append_first(self, table_id: str, name: str, rows: list[tuple], drafts: str) -> bool:
        """Append records under a name that only one writer can take; False if it is taken.

        The records are written below ``drafts`` first and appear as a whole.
        """
        draft = f"{drafts.rstrip('/')}/{path_safe(table_id)}/{unique_suffix()}"
        self._records(rows).write.mode("errorifexists").parquet(draft)
        return move_to_free_name(self.spark, draft, f"{self.root}/{path_safe(table_id)}/{name}")

    def append_rows(self, table_id: str, rows: list[tuple], tag: str = "") -> str:
        return self.append(table_id, self._records(rows), tag)

    def _records(self, rows: list[tuple]) -> DataFrame:
        """A few records as constants of a plan, which take one task and no Python worker."""
        constant = lambda value: F.lit(value.isoformat() if isinstance(value, datetime) else value)
        one = self.spark.range(0, 1, 1, 1)
        frames = [one.select(*[constant(v).cast(f.dataType).alias(f.name) for v, f in zip(row, self.schema.fields, strict=True)]) for row in rows]
        return reduce(DataFrame.unionAll, frames)
