"""Finds benchmark passages in documents with a prefix-filtered join.

An item window occurs in a document only if all its words do, so its rarest
word is prefix enough: documents look up only that word. Where it stands in the
window gives the one place where the window can start; that place must lie
inside the document, and then every word is compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tidemark.llm.arrays import covered, list_column, ranges, runs, separators, slices, text_bytes, word_codes, words

_SEPARATORS = separators((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20

_SPAN = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
_RESULT = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("hits", T.ArrayType(_SPAN)), T.StructField("items", T.ArrayType(T.LongType()))])


def _codes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(column)
    data = _LOWER[data]
    starts, ends, firsts = words(data, offsets, _SEPARATORS)
    return word_codes(data, starts, ends), firsts


@dataclass(frozen=True)
class _Windows:
    """Item windows sorted by their rarest word: that word, where it stands, the window's words, its size and its item."""

    token: np.ndarray
    offset: np.ndarray
    words: np.ndarray
    size: np.ndarray
    item: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, codes: np.ndarray, offsets: np.ndarray, length: int, counts: dict[int, int]) -> _Windows:
        sizes = np.diff(offsets)
        windows = np.where(sizes > 0, np.maximum(sizes - length + 1, 1), 0)
        start = ranges(offsets[:-1], windows)
        size = np.repeat(np.minimum(sizes, length), windows)
        place = np.arange(length)
        inside = place < size[:, None]
        table = np.where(inside, codes[np.minimum(start[:, None] + place, max(len(codes) - 1, 0))], np.uint64(0))
        found, which = np.unique(table, return_inverse=True)
        frequency = np.array([counts.get(int(x), 0) for x in found.view(np.int64)], np.int64)[which.reshape(table.shape)]
        offset = np.where(inside, frequency, np.iinfo(np.int64).max).argmin(1)
        token = table[np.arange(len(table)), offset]
        order = np.argsort(token)
        return cls(token[order], offset[order], table[order], size[order], np.repeat(ids, windows)[order])

    def occurrences(self, codes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start among the words of the texts, and window, of every occurrence."""
        low_bits = np.uint64(0xFFFF)
        maybe = np.zeros(1 << 16, bool)
        maybe[(self.token & low_bits).astype(np.int64)] = True
        at = np.flatnonzero(maybe[(codes & low_bits).astype(np.int64)])
        low, high = np.searchsorted(self.token, codes[at], "left"), np.searchsorted(self.token, codes[at], "right")
        window = ranges(low, high - low)
        at = np.repeat(at, high - low)
        row = np.searchsorted(offsets, at, "right") - 1
        start = at - self.offset[window]
        fits = (start >= offsets[row]) & (start + self.size[window] <= offsets[row + 1])
        start, window = start[fits], window[fits]
        for i in range(self.words.shape[1]):
            ends = self.size[window] <= i
            same = ends | (codes[np.minimum(start + i, len(codes) - 1)] == self.words[window, i])
            start, window = start[same], window[same]
        return start, window


def _word_counts(documents: DataFrame, text: str, vocabulary: np.ndarray) -> dict[int, int]:
    """How often each word of the vocabulary stands in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for part in slices(batch, text):
                codes, _ = _codes(part[text])
                place = np.minimum(np.searchsorted(vocabulary, codes), len(vocabulary) - 1)
                total += np.bincount(place[vocabulary[place] == codes], minlength=len(vocabulary))
        seen = np.flatnonzero(total)
        yield pa.record_batch({"word": pa.array(vocabulary[seen].view(np.int64)), "n": pa.array(total[seen])})

    counted = documents.select(text).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n"))
    return dict(map(tuple, counted.collect()))


def mark_benchmark_passages(documents: DataFrame, benchmark: DataFrame, text: str = "text", length: int = 10, block_bytes: int = 4 << 20) -> DataFrame:
    """Adds ``contamination`` to every document: its number of words, the runs of words that stand in benchmark items, and those items.

    benchmark: ``item_id`` (whole numbers) and ``text``. A window is ``length``
        consecutive words of an item, or a shorter item as a whole. Items are
        taken in blocks of about ``block_bytes`` of text, so a benchmark of any
        size is searched with bounded memory, one pass over the documents for
        the counts and one for the search per block; an item must fit in memory.

    Words are runs of ASCII letters, digits and all other characters beyond
    ASCII, with A-Z in lower case. Null and empty texts have no words; items
    without words or without an id occur nowhere. Repeated items count once per
    id, repeated documents each for themselves. A column ``contamination`` in
    the input is replaced. Documents keep all other columns.
    """
    benchmark = benchmark.select("item_id", "text").where("item_id is not null and text is not null")
    blocks = int((benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes) + 1
    none = F.lit(None).cast(_RESULT)
    found = documents.withColumn("contamination", none)
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        codes, offsets = _codes(rows["text"])
        vocabulary = np.unique(codes)
        counts = _word_counts(documents, text, vocabulary) if len(vocabulary) else {}
        found = _search(found, text, _Windows.of(rows["item_id"].cast(pa.int64()).to_numpy(), codes, offsets, length, counts))
    return found


def _search(documents: DataFrame, text: str, windows: _Windows) -> DataFrame:
    fields = to_arrow_schema(documents.schema)
    shared = documents.sparkSession.sparkContext.broadcast(windows)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                yield mark(part, shared.value)

    def mark(part: pa.RecordBatch, windows: _Windows) -> pa.RecordBatch:
        codes, offsets = _codes(part[text])
        start, window = windows.occurrences(codes, offsets) if len(windows.token) and len(codes) else (np.zeros(0, np.int64),) * 2
        before = part["contamination"]
        hit = covered(*_spans(before, "hits", offsets), len(codes)) | covered(start, start + windows.size[window], len(codes))
        row, begin, end = runs(hit, offsets)
        owner, item = np.searchsorted(offsets, start, "right") - 1, windows.item[window]
        old = before.field("items")
        owner = np.append(owner, np.repeat(np.arange(len(part)), old.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)))
        item = np.append(item, old.flatten().to_numpy(zero_copy_only=False).astype(np.int64))
        pairs = np.unique(np.stack([owner, item], 1), axis=0)
        spans = pa.StructArray.from_arrays([pa.array(begin), pa.array(end)], ["start", "end"])
        result = pa.StructArray.from_arrays(
            [pa.array(np.diff(offsets)), list_column(spans, np.bincount(row, minlength=len(part))), list_column(pa.array(pairs[:, 1]), np.bincount(pairs[:, 0], minlength=len(part)))],
            ["n_words", "hits", "items"],
        )
        columns = [result.cast(f.type) if f.name == "contamination" else part[f.name] for f in fields]
        return pa.record_batch(columns, schema=fields)

    return documents.mapInArrow(search, documents.schema)


def _spans(before: pa.StructArray, name: str, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs that earlier blocks have found, as places among all words."""
    lists = before.field(name)
    base = np.repeat(offsets[:-1], lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    spans = lists.flatten()
    return tuple(base + spans.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(2))


def benchmark_passages_report(spark, tables: str) -> DataFrame:
    """For each document: how many of its words stand in passages of benchmark items, and in which items."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    found = F.col("contamination")
    hit = F.aggregate(found["hits"], F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    items = F.array_join(F.array_sort(F.transform(found["items"], lambda i: i.cast("string"))), ",")
    return mark_benchmark_passages(documents, spark.read.parquet(f"{tables}/benchmark.parquet")).select(
        "doc_id", found["n_words"].alias("n_words"), hit.alias("n_hit"), F.size(found["items"]).cast("long").alias("n_items"), F.sha2(items, 256).alias("items_sha256"), (hit > 0).alias("contaminated")
    )
