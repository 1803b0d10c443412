"""Which files below a deployment's root no retained replica version needs."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.sinks.logs import path_exists
from tidemark.sinks.replica import ReplicaStore

_KINDS = ("_staging", "replicas", "_replica_log")


def unneeded_files(replicas: ReplicaStore, keep_versions: int = 2) -> DataFrame:
    """Lists files that nothing reads once only the newest ``keep_versions`` versions of each table stay.

    These are all staged changes, the replica and tombstone files that no kept
    version names, and older versions' log records. Returns ``kind`` (_staging,
    replicas or _replica_log), ``path`` and ``bytes``. Deleting them is the
    caller's decision; do it while no sync runs. Quarantined rows and
    checkpoints are never listed.
    """
    spark, root = replicas.spark, replicas.root
    newest = Window.partitionBy("table_id").orderBy(F.desc("replica_version"))
    log = replicas.log.read().withColumn("log", F.expr("regexp_extract(_metadata.file_path, '^(.*)/[^/]+$', 1)"))
    kept = log.withColumn("age", F.row_number().over(newest)).where(F.col("age") <= keep_versions)

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Data files, and folders of tombstones and log records, that a version needs; from the root on."""
        for batch in batches:
            names = []
            for row in batch.to_pylist():
                data = row["data_path"].removeprefix(f"{root}/")
                names += [f"{data}/{p['file']}" for p in json.loads(row["parts_json"])]
                names += [p.removeprefix(f"{root}/") for p in json.loads(row["tombstones_json"])]
                names.append("_replica_log/" + row["log"].rpartition("/_replica_log/")[2])
            yield pa.record_batch({"needed": pa.array(names, pa.string())})

    needed = kept.select("data_path", "parts_json", "tombstones_json", "log").mapInArrow(named, "needed string").distinct()
    # the files' names and sizes alone; their contents are not read
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load([f"{root}/{k}" for k in _KINDS if path_exists(spark, f"{root}/{k}")])
    listed = files.select(F.regexp_extract("path", f"/({'|'.join(_KINDS)})/.*$", 1).alias("kind"), "path", F.col("length").alias("bytes"))
    place = F.regexp_extract("path", f"/((?:{'|'.join(_KINDS)})/.*)$", 1)
    listed = listed.withColumn("place", place).withColumn("folder", F.regexp_extract("place", "^(.*)/[^/]+$", 1))
    by_name = listed.join(needed, F.col("needed") == F.col("place"), "left_anti")
    return by_name.join(needed, F.col("needed") == F.col("folder"), "left_anti").select("kind", "path", "bytes")
