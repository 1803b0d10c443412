"""Cuts tables into consecutive ranges of keys with a bounded number of rows.

Rows are counted by key first, so a key that holds much of a table costs no more
than any other. The keys are then dealt by ranges, and each task closes a piece
when the next key wouldn't fit. Only the pieces at the borders of two tasks may
still have to be joined; those few are settled apart.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.merge import q
from tidemark.session import shared_dir

_PIECES = "task int, place long, from_key array<string>, to_key array<string>, rows long"
_COUNTED = "tidemark_rows"


def key_text(df: DataFrame, name: str) -> Column:
    """A key column as text, binary values as lower-case hex."""
    return F.lower(F.hex(q(name))) if isinstance(df.schema[name].dataType, T.BinaryType) else q(name).cast("string")


def _pack(batches: Iterator[pa.RecordBatch], most_rows: int) -> Iterator[pa.RecordBatch]:
    """Closes a piece wherever the next key would make it too large."""
    place, piece = 0, None

    def closed() -> pa.RecordBatch:
        task, first, last, rows = piece
        columns = [pa.array([task], pa.int32()), pa.array([place], pa.int64()), pa.array([first], pa.list_(pa.string())), pa.array([last], pa.list_(pa.string())), pa.array([rows], pa.int64())]
        return pa.record_batch(columns, ["task", "place", "from_key", "to_key", "rows"])

    for batch in batches:
        keys, until = batch["key"], np.cumsum(batch["rows"].to_numpy())
        at, before = 0, 0
        while at < batch.num_rows:
            held = piece[3] if piece else 0
            end = int(np.searchsorted(until, before + most_rows - held, "right"))
            if end <= at and piece:
                yield closed()
                place, piece = place + 1, None
                continue
            end = max(end, at + 1)  # a key is never parted
            first = piece[1] if piece else keys[at].as_py()
            piece = batch["task"][0].as_py(), first, keys[end - 1].as_py(), held + int(until[end - 1]) - before
            at, before = end, int(until[end - 1])
    if piece:
        yield closed()


def key_pieces(df: DataFrame, keys: Sequence[str], most_rows: int = 50_000) -> DataFrame:
    """Consecutive ranges of keys, each of at most ``most_rows`` rows unless it is a single key.

    Two neighbouring ranges together have more. Returns ``piece`` (from 1 on, in
    the order of the keys), ``from_key`` and ``to_key``, the least and greatest
    key as lists of text, and ``rows``. NULL sorts first. An empty table has no
    ranges.
    """
    columns = [q(k) for k in keys]
    counted = df.groupBy(*columns).agg(F.count(F.lit(1)).alias(_COUNTED))
    ordered = counted.repartitionByRange(*columns).sortWithinPartitions(*columns)
    named = ordered.select(F.spark_partition_id().alias("task"), F.array(*[key_text(df, k) for k in keys]).alias("key"), F.col(_COUNTED).alias("rows"))
    shared_dir(df.sparkSession)
    pieces = named.mapInArrow(lambda batches: _pack(batches, most_rows), _PIECES).checkpoint()
    # at most two pieces for each task
    ends = pieces.groupBy("task").agg(F.max("place").alias("last"))
    border = pieces.join(F.broadcast(ends), "task").where("place = 0 or place = last").orderBy("task", "place").collect()
    groups, inner = _join_borders(border, most_rows)
    spark = df.sparkSession
    joined = spark.createDataFrame(groups, "piece long, from_key array<string>, to_key array<string>, rows long")
    offsets = F.broadcast(spark.createDataFrame(inner, "task int, last long, before long"))
    between = pieces.join(offsets, "task").where("place > 0 and place < last")
    found = between.select((F.col("before") + F.col("place")).alias("piece"), "from_key", "to_key", "rows").unionByName(joined)
    return found.select(F.col("piece").cast("int").alias("piece"), "from_key", "to_key", "rows")


def _join_borders(border: Sequence, most_rows: int) -> tuple[list[tuple], list[tuple]]:
    """Numbered border pieces, small neighbours joined; and for each task the number before its inner pieces."""
    groups, inner, number = [], [], 0
    for row in border:
        if row["place"] == 0 and groups and groups[-1][3] + row["rows"] <= most_rows:
            groups[-1] = (number, groups[-1][1], row["to_key"], groups[-1][3] + row["rows"])
        else:
            number = number + 1 if row["place"] == 0 else inner[-1][2] + row["place"]
            groups.append((number, row["from_key"], row["to_key"], row["rows"]))
        if row["place"] == 0:
            inner.append((row["task"], row["last"], number))
    return groups, inner
