"""Least and greatest keys of files, and which files a batch of keys can touch.

A key is compared as a tuple of its columns' values, NULL first, as Spark orders
them; text goes by code points, which is the order of its UTF-8 bytes.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.merge import q

Key = tuple
#: Into so many ranges a batch's keys are summed up at most, give or take one for each task.
MOST_RANGES = 2048
_READ = {T.DecimalType: Decimal, T.DateType: date.fromisoformat, T.TimestampType: datetime.fromisoformat, T.TimestampNTZType: datetime.fromisoformat}
_PLAIN = (T.IntegralType, T.StringType, T.BooleanType)


def comparable(schema: T.StructType, keys: Sequence[str]) -> bool:
    """Whether keys of these columns can be compared outside Spark; floating-point and nested ones can't."""
    return bool(keys) and all(isinstance(schema[k].dataType, (*_PLAIN, *_READ)) for k in keys)


def to_text(key: Sequence) -> list:
    """A key's values as JSON takes them."""
    return [v if v is None or isinstance(v, (bool, int, str)) else str(v) for v in key]


def from_text(values: Sequence, schema: T.StructType, keys: Sequence[str]) -> Key:
    read = [_READ.get(type(schema[k].dataType), lambda v: v) for k in keys]
    return tuple(None if v is None else f(v) for v, f in zip(values, read, strict=True))


def order(key: Key) -> tuple:
    return tuple((v is not None, v) if v is not None else (False,) for v in key)


def key_ranges(rows: DataFrame, keys: Sequence[str], count: int) -> list[tuple[Key, Key]]:
    """The least and greatest keys of consecutive stretches of the rows' keys, in order.

    ``count`` is about how many rows there are. Few rows give a range for each key.
    """
    columns = [q(k) for k in keys]
    stretch = max(0, (max(count, 1) - 1).bit_length() - MOST_RANGES.bit_length() + 1)
    placed = rows.select(*columns).distinct().sort(*columns).withColumn("stretch", F.shiftright(F.monotonically_increasing_id(), stretch))
    key = F.struct(*columns)
    found = placed.groupBy("stretch").agg(F.min(key).alias("least"), F.max(key).alias("greatest")).collect()
    return sorted(((tuple(r["least"]), tuple(r["greatest"])) for r in found), key=lambda r: order(r[0]))


def overlapping(ranges: Sequence[tuple[Key, Key]], least: Key, greatest: Key) -> bool:
    """Whether any of the ranges, which are in order and apart, has a part between two keys."""
    last = bisect_right(ranges, order(greatest), key=lambda r: order(r[0])) - 1
    return last >= 0 and order(ranges[last][1]) >= order(least)
