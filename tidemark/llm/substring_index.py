"""Removes passages that an earlier document has already, with FM-indexes searched backwards.

A shard's stretches of text become one sequence of word numbers with a
separator after each stretch. Its Burrows-Wheeler transform is kept as a
wavelet matrix of packed bits, on which each search step narrows the range of
suffixes that begin with the words read so far. How far a search gets is the
matching statistic of its end: intervals where it reaches the threshold repeat.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tidemark.llm.arrays import covered, ordered, ranges, separators, text_column, window_starts, word_codes, words
from tidemark.llm.repeats import Repeats, Units, map_repeats

WHITE_SPACE = separators((0x20, 0x20), (0x09, 0x0D))


class FMIndex:
    """Counts and locates sequences of up to ``depth`` symbols; symbols are whole numbers from 0."""

    def __init__(self, symbols: np.ndarray, depth: int):
        padded = np.append(symbols, np.zeros(depth - 1, np.int64))
        self.suffixes = np.argsort(ordered(padded, 1, depth), kind="stable")
        self.before = np.append(0, np.cumsum(np.bincount(symbols)))
        self._build(symbols[self.suffixes - 1])

    def _build(self, last: np.ndarray) -> None:
        """The wavelet matrix: per bit of the symbols, from the highest, packed bits and counts of ones before each 64."""
        self.levels = []
        for shift in range(int(last.max()).bit_length() - 1, -1, -1):
            bits = (last >> shift) & 1
            padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
            padded[: len(bits)] = bits
            packed = np.packbits(padded, bitorder="little").view(np.uint64)
            ones = np.append(0, np.cumsum(np.bitwise_count(packed), dtype=np.int64))
            self.levels.append((shift, packed, ones, len(bits) - int(ones[-1])))
            last = np.concatenate([last[bits == 0], last[bits == 1]])
        symbols = np.arange(len(self.before) - 1)
        self.origin = self._rank(symbols, np.zeros(len(symbols), np.int64))

    def _rank(self, symbol: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Places in the sorted transform; less the same for place 0, how often each symbol stands before each end."""
        for shift, packed, ones, zeros in self.levels:
            block = ends >> 6
            rest = (np.uint64(1) << (ends & 63).astype(np.uint64)) - np.uint64(1)
            one = ones[block] + np.bitwise_count(packed[block] & rest)
            ends = np.where((symbol >> shift) & 1, zeros + one, ends - one)
        return ends

    def matching_statistics(self, symbols: np.ndarray, ends: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each end: how many symbols before it, ``limit`` at most, stand in several places of the indexed text.

        Also returns the range of these places in ``suffixes``. All ends are
        searched backwards at once, each until one suffix is left: the text's
        own. A range of one belongs to the last symbols searched.
        """
        symbol = symbols[ends - 1]
        low, high = self.before[symbol], self.before[symbol + 1]
        matched = (high - low > 1).astype(np.int64)
        live = np.flatnonzero(matched)
        for i in range(2, limit + 1):
            symbol = symbols[ends[live] - i]
            places = self._rank(np.tile(symbol, 2), np.concatenate([low[live], high[live]]))
            base = self.before[symbol] - self.origin[symbol]
            low[live], high[live] = base + places[: len(live)], base + places[len(live) :]
            live = live[high[live] - low[live] > 1]
            matched[live] = i
        return matched, low, high


def matching_windows(data: np.ndarray, codes: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each start of ``length`` words of one text: the first start of an equal sequence, and how many there are."""
    starts = window_starts(offsets, length)
    if not len(starts):
        return starts, starts, starts
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    symbols = np.zeros(len(codes) + len(offsets) - 1, np.int64)
    place = np.arange(len(codes)) + row
    symbols[place] = np.unique(codes, return_inverse=True)[1] + 1
    index = FMIndex(symbols, length)
    matched, low, high = index.matching_statistics(symbols, place[starts] + length, length)
    first, copied = starts.copy(), np.flatnonzero(matched == length)
    if len(copied):
        found, one, which = np.unique(low[copied], return_index=True, return_inverse=True)
        at = np.append(index.suffixes, 0)
        least = np.minimum.reduceat(at, np.stack([found, high[copied][one]], 1).ravel())[::2]
        text_place = np.zeros(len(symbols), np.int64)
        text_place[place] = np.arange(len(codes))
        first[copied] = text_place[least][which]
    return starts, first, high - low


def word_units(length: int) -> Units:
    def split(data: np.ndarray, offsets: np.ndarray):
        starts, ends, firsts = words(data, offsets, WHITE_SPACE)
        return word_codes(data, starts, ends), firsts, starts, ends

    return Units(length, max(1, length // 4), split, matching_windows)


def remove_earlier_passages(documents: DataFrame, id_column: str = "doc_id", text_column_name: str = "text", length: int = 13) -> DataFrame:
    """Removes each word in a run of ``length`` words that also starts in a document with a smaller id.

    Words are separated by ASCII white space. The remaining words are joined by
    one space; texts that lose nothing stay as they are. Returns all columns of
    the documents, the text replaced, with ``repeats``: the number of words
    (``n_words``), of removed ones (``n_removed``), and the remaining words
    (``kept``). A column of that name in the input is replaced.

    Windows are judged on the input and never cross texts. A null text has no
    words and stays null; rows with equal ids don't count as earlier than one
    another; rows without an id come last. An empty table gives an empty result.
    """
    documents = documents.drop("repeats")
    counts = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("kept", T.StringType())])
    schema = T.StructType([*documents.schema.fields, T.StructField("repeats", counts)])

    def cut(table: pa.Table, ids, data, rows, offsets, low, high, found: Repeats) -> pa.Table:
        earlier = found.first_id < ids[found.row]
        start = (offsets[found.row] + found.start)[earlier]
        gone = covered(start, start + found.count[earlier] + length - 1, len(low))
        kept = np.append(0, np.cumsum(~gone))[offsets]
        # each kept word with the byte after it, which becomes the space; a text's last word goes without
        sizes = (high - low + 1)[~gone]
        padded = np.append(data, np.uint8(0x20))
        joined = padded[ranges(low[~gone], sizes)]
        ends = np.cumsum(sizes)
        joined[ends - 1] = 0x20
        last = kept[1:][np.diff(kept) > 0] - 1
        whole = np.ones(len(joined), bool)
        whole[ends[last] - 1] = False
        bounds = np.append(0, np.cumsum(whole))[np.append(0, ends)[kept]]
        removed = np.diff(offsets) - np.diff(kept)
        texts = text_column(joined[whole], bounds, pa.string())
        counted = pa.StructArray.from_arrays([pa.array(np.diff(offsets)), pa.array(removed), texts], ["n_words", "n_removed", "kept"])
        at = table.column_names.index(text_column_name)
        cleaned = pa.compute.if_else(pa.array(removed > 0), texts, table[text_column_name])
        return table.set_column(at, text_column_name, cleaned).append_column("repeats", counted).cast(to_arrow_schema(schema))

    return map_repeats(documents, id_column, text_column_name, word_units(length), cut, schema)


def earlier_passages_report(spark, tables: str) -> DataFrame:
    """Digest of each document after removing the 13-word passages that a document with a smaller id has."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    repeats = F.col("repeats")
    return remove_earlier_passages(documents).select("doc_id", repeats["n_words"].alias("n_words"), repeats["n_removed"].alias("n_removed"), F.sha2(repeats["kept"].cast("binary"), 256).alias("kept_sha256"))
