"""Replica versions made of files, rewritten only where a batch touches them.

A replica is Parquet partitioned by ``sync_date``, so readers may prune by the
date of the load. Parquet has no row-level ``MERGE``, and writing over files
being read would destroy them, so every write lands in new folders
``sync_date=<d>/tidemark_write=<unique id>`` below the table's data folder. A
version is the list of files ("parts") it consists of, recorded in the replica
log once the write has finished: a failed write is never seen, the previous
version stays readable throughout, and the stored schema lets an empty replica
read back fully typed. The record takes the name of its version, which only one
writer can have; a writer that comes second fails.

A merge rewrites only the files that hold one of the batch's keys; every other
part of the previous version is carried over by reference. Files are cut by
ranges of keys, and the version says which, so a merge looks for its keys only
where they can be.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tidemark.functions.envelope import SEQVAL, START_LSN, SYNC_DATE, SYNC_TIME
from tidemark.sinks.key_ranges import comparable, from_text, key_ranges, overlapping, to_text
from tidemark.sinks.logs import RecordLog, path_safe, unique_suffix

WRITE_COLUMN = "tidemark_write"
_PATH = "_metadata.file_path"
# Folders of deleted keys after which the next version writes them as one.
MOST_TOMBSTONE_FOLDERS = 50

REPLICA_LOG_SCHEMA = T.StructType(
    [
        T.StructField("table_id", T.StringType()),
        T.StructField("replica_version", T.LongType()),
        T.StructField("data_path", T.StringType()),
        T.StructField("parts_json", T.StringType()),
        T.StructField("tombstones_json", T.StringType()),
        T.StructField("schema_json", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("last_lsn", T.StringType()),
        T.StructField("stream_batch_id", T.LongType()),
        T.StructField("stream_id", T.StringType()),
        T.StructField("written_at", T.TimestampNTZType()),
    ]
)


@dataclass(frozen=True)
class ReplicaPart:
    """One file of a replica, named from the replica's folder; its rows have one sync date.

    ``least`` and ``greatest`` are its first and last key, where they are known.
    """

    file: str
    date: str | None
    rows: int
    least: tuple | None = None
    greatest: tuple | None = None

    @classmethod
    def from_record(cls, record: dict) -> ReplicaPart:
        bounds = (tuple(record[name]) if record.get(name) is not None else None for name in ("least", "greatest"))
        return cls(record["file"], record["date"], record["rows"], *bounds)

    def to_record(self) -> dict:
        return {name: value for name, value in vars(self).items() if value is not None or name == "date"}


@dataclass(frozen=True)
class ReplicaVersion:
    table_id: str
    version: int
    data_path: str
    parts: tuple[ReplicaPart, ...]
    tombstones: tuple[str, ...]
    schema: T.StructType
    rows: int | None
    last_lsn: str | None
    stream_batch_id: int | None
    stream_id: str | None = None

    def dates(self) -> set[str | None]:
        return {p.date for p in self.parts}


def _part_name(path: str) -> str:
    """A file's name from its date folder on."""
    return "/".join(path.rsplit("/", 3)[1:])


def _date_text(value) -> str | None:
    if value is None:
        return None
    return value.isoformat() if isinstance(value, (date, datetime)) else str(value)


class StaleWriterError(RuntimeError):
    """Another writer has committed a version since this one read the replica."""


class ReplicaStore:
    """Versioned replicas under one root directory.

    ``rows_per_file`` bounds how much a change of one key rewrites.
    """

    def __init__(self, spark: SparkSession, root: str, rows_per_file: int = 2_000_000):
        self.spark = spark
        self.rows_per_file = rows_per_file
        self.root = root.rstrip("/")
        self.log = RecordLog(spark, f"{self.root}/_replica_log", REPLICA_LOG_SCHEMA)
        self._current: dict[str, ReplicaVersion | None] = {}

    def current(self, table_id: str) -> ReplicaVersion | None:
        """The newest committed version of a table, or None if it has none.

        The log is read once per store; later answers come from what this
        store has read or committed. A commit fails if the log has moved on.
        """
        if table_id not in self._current:
            self._current[table_id] = self._read_current(table_id)
        return self._current[table_id]

    def _read_current(self, table_id: str) -> ReplicaVersion | None:
        newest = self.log.newest(table_id)
        if newest is None:
            return None
        row = self.log.read_pattern(newest).first()
        parts = tuple(map(ReplicaPart.from_record, json.loads(row["parts_json"])))
        return ReplicaVersion(
            table_id=row["table_id"],
            version=row["replica_version"],
            data_path=row["data_path"],
            parts=parts,
            tombstones=tuple(json.loads(row["tombstones_json"])),
            schema=T.StructType.fromJson(json.loads(row["schema_json"])),
            rows=row["rows"],
            last_lsn=row["last_lsn"],
            stream_batch_id=row["stream_batch_id"],
            stream_id=row["stream_id"],
        )

    def exists(self, table_id: str) -> bool:
        return self.current(table_id) is not None

    def read(
        self,
        table_id: str,
        version: ReplicaVersion | None = None,
        dates: Iterable[str | None] | None = None,
    ) -> DataFrame:
        """A version's rows, optionally only those of some sync dates."""
        v = version or self.current(table_id)
        if v is None:
            raise LookupError(f"no replica for {table_id}")
        parts = v.parts if dates is None else [p for p in v.parts if p.date in set(dates)]
        return self.read_parts(v, parts)

    def read_parts(self, version: ReplicaVersion, parts: Sequence[ReplicaPart]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], version.schema)
        paths = [f"{version.data_path}/{p.file}" for p in parts]
        df = self.spark.read.option("basePath", version.data_path).schema(version.schema).parquet(*paths)
        return df.drop(WRITE_COLUMN)

    def read_tombstones(self, version: ReplicaVersion, key_schema: T.StructType) -> DataFrame:
        """Keys that were deleted, with the position of each delete.

        Keys that came back keep theirs, which is older than their row's
        position and so decides nothing.
        """
        if not version.tombstones:
            return self.spark.createDataFrame([], key_schema)
        return self.spark.read.schema(key_schema).parquet(*version.tombstones)

    def touched_parts(self, version: ReplicaVersion, keys: Sequence[str], batch: DataFrame) -> list[ReplicaPart]:
        """The version's files that hold a key of ``batch``, a table that was written.

        Files whose range has none of the batch's keys aren't read. Of the others
        only the key columns are, the batch's keys are the small side of a semi
        join, and only file names reach the driver.
        """
        if len(version.parts) <= 1:
            return list(version.parts)
        parts = self._possible_parts(version, keys, batch)
        if not parts:
            return []
        quoted = [F.col(f"`{k}`") for k in keys]
        paths = [f"{version.data_path}/{p.file}" for p in parts]
        rows = self.spark.read.option("basePath", version.data_path).schema(version.schema).parquet(*paths)
        held = rows.select(*quoted, F.col(_PATH).alias(WRITE_COLUMN)).join(batch.select(*quoted).distinct(), list(keys), "left_semi")
        touched = {_part_name(r[0]) for r in held.select(WRITE_COLUMN).distinct().collect()}
        return [p for p in parts if p.file in touched]

    def _possible_parts(self, version: ReplicaVersion, keys: Sequence[str], batch: DataFrame) -> list[ReplicaPart]:
        """The files whose range of keys has a key of the batch, and those without a known range."""
        if not comparable(version.schema, keys) or all(p.least is None for p in version.parts):
            return list(version.parts)
        ranges = key_ranges(batch, keys, batch.count())
        read = lambda key: from_text(key, version.schema, keys)
        return [p for p in version.parts if p.least is None or overlapping(ranges, read(p.least), read(p.greatest))]

    def changed_rows(self, old: ReplicaVersion, new: ReplicaVersion, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        """Rows that only the old version has, and rows that only the new one has.

        Rows with the same key and position are the same. Files that both
        versions consist of are not read.
        """
        both, same = set(old.parts) & set(new.parts), [*keys, START_LSN, SEQVAL]
        gone = self.read_parts(old, [p for p in old.parts if p not in both])
        come = self.read_parts(new, [p for p in new.parts if p not in both])
        return gone.join(come.select(*same), same, "left_anti"), come.join(gone.select(*same), same, "left_anti")

    def write(
        self,
        table_id: str,
        rows: DataFrame,
        written_at: datetime,
        last_lsn: str | None = None,
        deleted: DataFrame | None = None,
        stream_batch_id: int | None = None,
        stream_id: str | None = None,
        cluster_by: Sequence[str] = (),
        keep: Sequence[ReplicaPart] = (),
    ) -> ReplicaVersion:
        """Write ``rows`` as new parts and commit them, with ``keep`` carried over, as the next version.

        ``sync_date`` is derived from ``sync_time``. ``deleted`` holds the keys
        that this version deletes, with their positions; they join the earlier
        versions' tombstones. ``cluster_by``, the key, sorts the files by ranges
        of keys, so that later changes of neighbouring keys touch few of them.

        Raises :class:`StaleWriterError` if another writer has committed since
        this store read the log; nothing of this write is seen then.
        """
        if WRITE_COLUMN in rows.columns:
            raise ValueError(f"column name {WRITE_COLUMN} is reserved for replica storage")
        if SYNC_DATE not in rows.columns:
            rows = rows.withColumn(SYNC_DATE, F.to_date(F.col(SYNC_TIME)))
        rows = rows.select(*[F.col(f"`{c}`") for c in rows.columns if c != SYNC_DATE], SYNC_DATE)
        schema = rows.schema
        previous = self.current(table_id)
        version = 1 if previous is None else previous.version + 1
        table_dir = f"{self.root}/replicas/{path_safe(table_id)}"
        data_path = previous.data_path if previous else f"{table_dir}/data"
        write_id = f"v{version}-{unique_suffix()}"
        if cluster_by:
            order = [F.col(f"`{c}`") for c in cluster_by]
            rows = rows.repartitionByRange(*order).sortWithinPartitions(SYNC_DATE, *order)
        (
            rows.withColumn(WRITE_COLUMN, F.lit(write_id))
            .write.mode("append")
            .option("maxRecordsPerFile", self.rows_per_file)
            .partitionBy(SYNC_DATE, WRITE_COLUMN)
            .parquet(data_path)
        )
        new_parts = self._written_parts(data_path, schema, write_id, cluster_by if comparable(schema, cluster_by) else ())
        tombstones = previous.tombstones if previous else ()
        if deleted is not None:
            path = f"{table_dir}/tombstones/{write_id}"
            if len(tombstones) >= MOST_TOMBSTONE_FOLDERS:
                deleted, tombstones = self.read_tombstones(previous, deleted.schema).unionByName(deleted), ()
            deleted.write.mode("errorifexists").parquet(path)
            tombstones = (*tombstones, path)
        parts = tuple(keep) + tuple(new_parts)
        total = sum(p.rows for p in parts)
        parts_json = json.dumps([p.to_record() for p in parts])
        record = (table_id, version, data_path, parts_json, json.dumps(tombstones), schema.json(), total, last_lsn,
                  stream_batch_id, stream_id, written_at)
        if not self.log.append_first(table_id, f"v{version:012d}", [record], f"{self.root}/_staging/_replica_log"):
            self._current.pop(table_id, None)
            raise StaleWriterError(f"{table_id}: version {version} has been committed by another writer")
        committed = ReplicaVersion(table_id, version, data_path, parts, tombstones, schema, total, last_lsn,
                                   stream_batch_id, stream_id)
        self._current[table_id] = committed
        return committed

    def _written_parts(self, data_path: str, schema: T.StructType, write_id: str, keys: Sequence[str]) -> list[ReplicaPart]:
        """The files of one write with their row counts and first and last keys; only key columns are read."""
        try:
            written = self.spark.read.option("basePath", data_path).schema(schema).parquet(f"{data_path}/*/{WRITE_COLUMN}={write_id}")
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc):  # nothing to write leaves no folder
                return []
            raise
        columns = [F.col(f"`{k}`") for k in keys]
        # a plain value is cheaper to aggregate than a struct
        key = F.struct(*columns) if len(keys) > 1 else columns[0] if keys else F.lit(None)
        found = written.groupBy(SYNC_DATE, F.col(_PATH).alias(WRITE_COLUMN)).agg(F.count(F.lit(1)), F.min(key), F.max(key)).collect()
        text = lambda key: None if key is None else tuple(to_text(key if len(keys) > 1 else [key]))
        return sorted((ReplicaPart(_part_name(r[1]), _date_text(r[0]), int(r[2]), text(r[3]), text(r[4])) for r in found), key=lambda p: p.file)
