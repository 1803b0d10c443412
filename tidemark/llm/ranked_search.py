"""Finds the documents that match texts best, by an index of bit-sliced signatures.

Each document's terms set a few bits in its signature, a Bloom filter. The
signatures of a block of documents are stored bit by bit: slice i says for which
documents bit i is set. The slices of a query term, combined, mark all documents
that may hold it, so the weights of the marked terms add up to an upper bound of
each document's score. Only documents whose bound reaches the score of the best
ones known so far are read again and scored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.arrays import list_column, mix, separators, slices, text_bytes, word_codes, words
from tidemark.session import new_run_root

_SEPARATORS = separators((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20

#: A term is entered once for each of these numbers of occurrences that it reaches.
_OCCURRENCES = np.array([1, 2, 3, 4, 6, 8, 12, 16, 24, 32, 64])
_BITS_PER_ENTRY = 12
_HASHES = 4
_BLOCK_DOCUMENTS = 1024
_BLOCK_BITS = 1 << 26


def _terms(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms, and where each text's terms begin (one more at the end)."""
    data, offsets = text_bytes(column)
    data = _LOWER[data]
    starts, ends, firsts = words(data, offsets, _SEPARATORS)
    return word_codes(data, starts, ends), firsts


def _counted(codes: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and number of occurrences of every distinct term of every text."""
    row = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    order = np.lexsort((codes, row))
    row, codes = row[order], codes[order]
    new = np.flatnonzero(np.append(True, (np.diff(row) != 0) | (codes[1:] != codes[:-1]))[: len(row)])
    return row[new], codes[new], np.diff(np.append(new, len(row)))


def _positions(codes: np.ndarray, level: np.ndarray | int, width: int) -> np.ndarray:
    """The bits of terms at a level of occurrences, one row per hash function."""
    spread = mix(codes + np.asarray(level, np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    step = (spread >> np.uint64(32)) | np.uint64(1)
    return np.stack([((spread + np.uint64(i) * step) & np.uint64(width - 1)).astype(np.int64) for i in range(_HASHES)])


def signature_index(documents: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Signatures of all documents, in blocks of documents with about equally many terms.

    Returns for each block the documents' ``ids`` (whole numbers), their numbers
    of terms (``lengths``), the ``width`` of the signatures in bits, and
    ``slices``, bit by bit. Texts without terms and rows without an id are left
    out.
    """
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text")).dropna()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 4 << 20):
                codes, firsts = _terms(part["text"])
                row, codes, count = _counted(codes, firsts)
                levels = np.searchsorted(_OCCURRENCES, count, "right")
                entries = np.bincount(row, levels, len(part)).astype(np.int64)
                # widths are powers of two
                width = 1 << np.ceil(np.log2(np.maximum(entries, 4) * _BITS_PER_ENTRY)).astype(np.int64)
                for bits in np.unique(width[entries > 0]):
                    members = np.flatnonzero((width == bits) & (entries > 0))
                    size = max(8, min(_BLOCK_DOCUMENTS, _BLOCK_BITS // int(bits)))
                    for first in range(0, len(members), size):
                        yield block(part["id"], np.diff(firsts), members[first : first + size], int(bits), row, codes, levels)

    def block(ids, lengths, members, width, row, codes, levels) -> pa.RecordBatch:
        place = np.full(len(ids), -1)
        place[members] = np.arange(len(members))
        own = place[row] >= 0
        row, codes, levels = place[row[own]], codes[own], levels[own]
        marked = np.zeros((width, -(-len(members) // 8) * 8), bool)
        for level in range(int(levels.max())):
            reached = levels > level
            marked[_positions(codes[reached], level, width), row[reached]] = True
        lists = [list_column(pa.array(v), np.array([len(members)])) for v in (ids.take(pa.array(members)), lengths[members])]
        return pa.record_batch([*lists, pa.array([width]), pa.array([np.packbits(marked, axis=1).tobytes()])], ["ids", "lengths", "width", "slices"])

    return rows.mapInArrow(build, "ids array<long>, lengths array<long>, width long, slices binary")


@dataclass(frozen=True)
class _Items:
    """Texts to search for: their ids, all their terms (sorted), how often each has each, and what the corpus says of the terms."""

    ids: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    weights: np.ndarray | None = None
    documents: int = 0
    length: int = 0

    @classmethod
    def of(cls, rows: pa.Table) -> _Items:
        codes, firsts = _terms(rows["text"])
        terms, which = np.unique(codes, return_inverse=True)
        ids, item = np.unique(rows["item_id"].to_numpy(), return_inverse=True)
        counts = np.zeros((len(ids), len(terms)))
        np.add.at(counts, (np.repeat(item, np.diff(firsts)), which), 1)
        return cls(ids, terms, counts)

    def weighed(self, documents: int, length: int, holders: np.ndarray) -> _Items:
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in holders], float)
        return _Items(self.ids, self.terms, self.counts, weights, documents, length)

    def found(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the codes are terms of the items, and which terms."""
        place = np.minimum(np.searchsorted(self.terms, codes), len(self.terms) - 1)
        held = self.terms[place] == codes
        return held, place[held]

    def share(self, occurrences: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """What a term's occurrences count in texts of these lengths, below 1,000,000."""
        longer = 75 + (25 * self.documents * lengths) // self.length
        return (1_000_000_000 * occurrences) // (1000 * occurrences + 12 * longer)

    def bounds(self, lengths: np.ndarray, width: int, packed: bytes) -> np.ndarray:
        """For each document of a block and each item a score that the document can't exceed."""
        sliced = np.frombuffer(packed, np.uint8).reshape(width, -1)
        terms, total = np.arange(len(self.terms)), np.zeros((len(self.terms), len(lengths)), np.float32)
        below = 0
        for level, most in enumerate([*(_OCCURRENCES[1:] - 1), None]):
            marked = np.bitwise_and.reduce(sliced[_positions(self.terms[terms], level, width)], axis=0)
            some = marked.any(axis=1)
            terms, marked = terms[some], marked[some]
            if not len(terms):
                break
            up_to = 1_000_000 if most is None else self.share(most, lengths)
            total[terms] += np.unpackbits(marked, axis=1, count=len(lengths)) * (up_to - below).astype(np.float32)
            below = up_to
        # rounding up more than single precision can lose
        return ((self.counts * self.weights).astype(np.float32) @ total).T * 1.001

    def scores(self, column: pa.Array, rows: int = 256) -> Iterator[tuple[int, np.ndarray]]:
        """Exact scores: the first row of some texts, and a row of one score per item for each."""
        codes, firsts = _terms(column)
        row, codes, count = _counted(codes, firsts)
        held, term = self.found(codes)
        row, count = row[held], count[held]
        share = self.share(count, np.diff(firsts)[row])
        weights = (self.counts * self.weights).T
        for first in range(0, len(column), rows):
            own = slice(*np.searchsorted(row, [first, first + rows]))
            table = np.zeros((min(rows, len(column) - first), len(self.terms)))
            table[row[own] - first, term[own]] = share[own]
            yield first, table @ weights  # whole numbers below 2^53, so the sums are exact


class _Best:
    """The documents with the highest values for each item, equal ones by id."""

    def __init__(self, items: int, most: int):
        self.most, self.least = most, np.zeros(items)
        self.item, self.document, self.value = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)

    def add(self, documents: np.ndarray, values: np.ndarray) -> None:
        row, item = np.nonzero((values >= self.least) & (values > 0))
        item, document, value = np.append(self.item, item), np.append(self.document, documents[row]), np.append(self.value, values[row, item])
        order = np.lexsort((document, -value, item))
        item = item[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        kept = order[rank < self.most]
        full = order[rank == self.most - 1]
        self.item, self.document, self.value = item[rank < self.most], document[kept], value[kept]
        self.least[item[rank == self.most - 1]] = value[full]

    def batch(self, ids: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([pa.array(ids[self.item], pa.int64()), pa.array(self.document), pa.array(self.value.astype(np.int64))], ["item_id", "document", "score"])


_SCORED = "item_id long, document long, score long"


def _highest(scored: DataFrame, most: int) -> DataFrame:
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "document")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def _weighed(rows: DataFrame, items: _Items) -> _Items:
    """Counts the documents, their terms, and the documents that hold each term of the items."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, length, holders = 0, 0, np.zeros(len(items.terms), np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                codes, firsts = _terms(part["text"])
                documents, length = documents + int((np.diff(firsts) > 0).sum()), length + len(codes)
                row = np.repeat(np.arange(len(part)), np.diff(firsts))
                held, term = items.found(codes)
                holders += np.bincount(np.unique(row[held] * len(items.terms) + term) % len(items.terms), minlength=len(items.terms))
        yield pa.record_batch([pa.array(np.arange(-2, len(holders))), pa.array([documents, length, *holders])], ["term", "n"])

    totals = dict(map(tuple, rows.mapInArrow(count, "term long, n long").where("n > 0").groupBy("term").agg(F.sum("n")).collect()))
    return items.weighed(totals.get(-2, 0), totals.get(-1, 0), np.array([totals.get(i, 0) for i in range(len(items.terms))]))


def search_ranked(documents: DataFrame, index: DataFrame, items: DataFrame, most: int = 20, id_column: str = "doc_id", text: str = "text", block_bytes: int = 1 << 16) -> DataFrame:
    """The ``most`` documents with the highest scores for each item.

    index: the ``signature_index`` of these documents, as a table that was
        written, since it is read twice.
    items: ``item_id`` (whole numbers) and ``text``. They are searched in blocks
        of about ``block_bytes`` of text.

    Terms are runs of ASCII letters, digits and all characters beyond ASCII,
    with A-Z in lower case. Rare terms weigh more, further occurrences count
    less and less, and long documents need more of them. Each of an item's terms
    counts as often as the item has it; different texts under one id are one
    item, copies count once.

    Returns ``item_id``, ``rank``, ``doc_id`` and ``score``; equal scores go by
    id. Documents without any of the terms, and those without an id, are never
    found. Rows with equal ids are scored each for itself.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text")).dropna()
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").dropna().distinct()
    blocks = int((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes) + 1
    found = spark.createDataFrame([], _SCORED + ", rank int")
    for block in range(blocks):
        wanted = _Items.of(items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow())
        if len(wanted.terms):
            wanted = _weighed(rows, wanted)
        if wanted.length:
            found = found.unionByName(_search(rows, index, wanted, most))
    return found.select("item_id", "rank", F.col("document").alias(id_column), "score")


def _search(rows: DataFrame, index: DataFrame, items: _Items, most: int) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(items)

    def bounds(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for ids, lengths, width, packed in zip(*(batch[name] for name in ("ids", "lengths", "width", "slices")), strict=True):
            yield ids.values.to_numpy(), shared.value.bounds(lengths.values.to_numpy(), width.as_py(), packed.as_py())

    def promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(len(shared.value.ids), most)
        for batch in batches:
            for ids, values in bounds(batch):
                best.add(ids, values)
        yield best.batch(shared.value.ids)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(len(shared.value.ids), most)
        for batch in batches:
            for part in slices(batch, "text"):
                for first, values in shared.value.scores(part["text"]):
                    best.add(part["id"].to_numpy()[first : first + len(values)], values)
        yield best.batch(shared.value.ids)

    # at most ``most`` documents for each item of the block
    likely = _highest(index.mapInArrow(promising, _SCORED), most).select(F.col("document").alias("id")).distinct()
    known = _highest(rows.join(F.broadcast(likely), "id", "left_semi").mapInArrow(score, _SCORED), most)
    reached = dict(map(tuple, known.where(F.col("rank") == most).select("item_id", "score").collect()))
    least = np.array([reached.get(int(i), 1) for i in items.ids])

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, values in bounds(batch):
                yield pa.record_batch([pa.array(ids[(values >= least).any(axis=1)])], ["id"])

    left = index.mapInArrow(possible, "id long").distinct()
    return _highest(rows.join(left, "id", "left_semi").mapInArrow(score, _SCORED), most)


def best_documents_report(spark, tables: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    documents, index = spark.read.parquet(f"{tables}/documents.parquet"), f"{new_run_root(spark, 'signatures')}/index"
    signature_index(documents).write.parquet(index)
    return search_ranked(documents, spark.read.parquet(index), spark.read.parquet(f"{tables}/benchmark.parquet"))
