"""Removes passages of bytes that occur more than once, with suffix arrays.

Only matches of at least ``length`` bytes count, so suffixes are sorted by that
many bytes. Equal strings then stand side by side in the order of their
positions; how far a match goes on beyond ``length`` is not computed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.arrays import BYTE_CODES, covered, list_column, runs, text_column, window_starts
from tidemark.llm.repeats import Repeats, Units, map_repeats


def suffix_array(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The given suffixes in the order of their first ``length`` bytes, equal ones by position, and whether each equals its predecessor.

    Sorts by a few bytes at a time, and goes on only with suffixes that still
    tie; ``group`` is the place of the first suffix that a suffix ties with.
    """
    padded = np.append(data, np.zeros(8, np.uint8))
    four = np.zeros(len(data), np.int64)
    for i in range(4):
        four = (four << 8) | padded[i : i + len(data)]
    suffixes, tied = starts.copy(), np.arange(len(starts))
    group = np.zeros(len(starts), np.int64)
    for depth in [*range(0, length - 4, 4), max(length - 4, 0), None]:
        ties = suffixes[tied]
        if depth is None:
            keys = (group[tied] << 32) | ties
        elif length < 4:
            keys = four[ties] >> 8 * (4 - length)
        else:
            keys = (group[tied] << 32) | four[ties + depth]
        order = np.argsort(keys)
        suffixes[tied], keys = ties[order], keys[order]
        if depth is not None:
            new = np.append(True, keys[1:] != keys[:-1])
            group[tied] = np.maximum.accumulate(np.where(new, tied, 0))
            alone = new & np.append(new[1:], True)
            tied = tied[~alone]
        if not len(tied):
            break
    return suffixes, group != np.arange(len(starts))


def previous_factors(data: np.ndarray, codes: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each start of ``length`` bytes of one text: the first start of an equal string, and how many there are."""
    starts = window_starts(offsets, length)
    if not len(starts):
        return starts, starts, starts
    suffixes, equal = suffix_array(data, starts, length)
    group = np.cumsum(~equal) - 1
    first = suffixes[~equal]
    back = np.argsort(suffixes)
    return starts, first[group[back]], np.bincount(group)[group[back]]


def byte_units(length: int) -> Units:
    def split(data: np.ndarray, offsets: np.ndarray):
        places = np.arange(len(data) + 1)
        return BYTE_CODES[data], offsets, places[:-1], places[1:]

    return Units(length, max(1, length * 12 // 25), split, previous_factors)


def remove_repeated_bytes(documents: DataFrame, id_column: str = "doc_id", text_column_name: str = "text", length: int = 200, keep_first: bool = False) -> DataFrame:
    """Cuts every byte that lies in a string of ``length`` bytes which starts in more than one place of the corpus.

    documents: ids (whole numbers) and texts; other columns are not returned.
    keep_first: leave the copy with the smallest id and place whole, and cut
        the later ones; otherwise all copies go.

    Returns id, ``n_bytes``, ``kept`` (the remaining bytes; a cut may split a
    character) and ``cuts`` (start and end of each maximal removed run, in
    order). Strings are judged on the input and never cross texts. A null text
    is an empty one; rows with equal ids are texts of their own; rows without
    an id come last in the order. An empty table gives an empty result.
    """
    schema = T.StructType([
        T.StructField(id_column, T.LongType()),
        T.StructField("n_bytes", T.LongType()),
        T.StructField("kept", T.BinaryType()),
        T.StructField("cuts", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))),
    ])

    def cut(table: pa.Table, ids, data, rows, offsets, low, high, found: Repeats) -> pa.Table:
        start = rows[found.row] + found.start
        later = (found.first_id < ids[found.row]) | ((found.first_id == ids[found.row]) & (found.first_start < found.start))
        chosen = later if keep_first else np.ones(len(start), bool)
        gone = covered(start[chosen], (start + found.count + length - 1)[chosen], len(data))
        row, begin, end = runs(gone, rows)
        kept = np.append(0, np.cumsum(~gone))[rows]
        cuts = pa.StructArray.from_arrays([pa.array(begin), pa.array(end)], ["start", "end"])
        return pa.table({
            id_column: table[id_column].cast(pa.int64()),
            "n_bytes": pa.array(np.diff(rows)),
            "kept": text_column(data[~gone], kept, pa.binary()),
            "cuts": list_column(cuts, np.bincount(row, minlength=table.num_rows)),
        })

    return map_repeats(documents.select(id_column, text_column_name), id_column, text_column_name, byte_units(length), cut, schema)


def repeated_bytes_report(spark, tables: str) -> DataFrame:
    """Digest of each document after removing every 200-byte string that the corpus repeats."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    cut = remove_repeated_bytes(documents)
    removed = F.aggregate("cuts", F.lit(0).cast("long"), lambda total, c: total + c["end"] - c["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("cuts").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
