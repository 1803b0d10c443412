"""Drops lines that recur in many documents, except in one of them.

Only hashes of lines are compared. They are sorted by ranges of hash and
document, so that equal lines follow each other, and each task streams through
its range: the first document of a run keeps the line, the others lose it. A
very common line spreads over several ranges; the tasks leave the runs at their
borders open, and a count for each range then settles those. The outcome is a
small bitmap for each document that loses lines; texts don't travel.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrays import separators, slices, text_bytes, word_codes
from tidemark.session import shared_dir

_SPACE = separators((0x20, 0x20), (0x09, 0x0D))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_LINE_BITS = 32


def line_keys(column: pa.Array | pa.ChunkedArray, least_length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, number in its text and a 128-bit hash of each line of at least ``least_length`` characters.

    White space at both ends doesn't count, nor does the case of A-Z.
    """
    data, offsets = text_bytes(column)
    breaks = np.flatnonzero(data == 0x0A)
    starts, ends = np.sort(np.append(offsets[:-1], breaks + 1)), np.sort(np.append(offsets[1:], breaks))
    lines = np.diff(np.searchsorted(breaks, offsets)) + 1
    row = np.repeat(np.arange(len(column)), lines)
    number = np.arange(len(row)) - np.repeat(np.cumsum(lines) - lines, lines)
    long = ends - starts >= least_length
    row, number, starts, ends = row[long], number[long], starts[long], ends[long]
    solid = np.flatnonzero(~_SPACE[data])
    first, last = np.searchsorted(solid, starts), np.searchsorted(solid, ends) - 1
    filled = first <= last
    row, number, starts, ends = row[filled], number[filled], solid[first[filled]], solid[last[filled]] + 1
    characters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    long = characters[ends] - characters[starts] >= least_length
    row, number, starts, ends = row[long], number[long], starts[long], ends[long]
    data = _LOWER[data]
    return row, number, word_codes(data, starts, ends).view(np.int64), word_codes(~data, starts, ends).view(np.int64)


def _decisions(batches: Iterator[pa.RecordBatch], least_documents: int) -> Iterator[pa.RecordBatch]:
    """Lines to drop, from lines sorted by hash and document.

    Rows with a hash are open: lines of the range's first run, which may have
    begun in an earlier range, and of its last one, if it has too few documents
    so far. A row without a place gives the number of documents of such a run
    in this range, and the first of them.
    """

    def rows(document, place, key=(None, None), documents=None) -> pa.RecordBatch:
        size = len(document)
        fixed = lambda value: pa.array([value], pa.int64()).take(pa.array(np.zeros(size, np.int64)))
        place = fixed(None) if place is None else pa.array(place)
        return pa.record_batch([pa.array(document, pa.int64()), place, fixed(key[0]), fixed(key[1]), fixed(documents)], ["document", "place", "high", "low", "documents"])

    key, document, seen, keeper, at_border = None, None, 0, None, True
    waiting: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        high, low, doc, place = (batch[name].to_numpy() for name in ("high", "low", "document", "place"))
        if key is None:
            key, keeper = (int(high[0]), int(low[0])), int(doc[0])
        begins = np.append((high[0], low[0]) != key, (np.diff(high) != 0) | (np.diff(low) != 0))
        another = begins | np.append(document is None or doc[0] != document, np.diff(doc) != 0)
        run, counted, starts = np.cumsum(begins), np.cumsum(another), np.flatnonzero(begins)
        rank = counted - np.append(-seen, counted[starts] - 1)[run]
        ends = np.append(starts, len(run)) - 1
        total = np.where(ends >= 0, rank[ends], seen)
        border = at_border & (run == 0)
        yield rows(doc[border], place[border], key)
        sure = ~border & (rank > 1) & (total[run] >= least_documents)
        yield rows(doc[sure], place[sure])
        if total[0] >= least_documents:
            yield from (rows(*part) for part in waiting)
            waiting = []
        if len(starts):
            if at_border:
                yield rows([keeper], None, key, int(total[0]))
            at_border, waiting, keeper = False, [], int(doc[starts[-1]])
        if not at_border and total[-1] < least_documents:
            undecided = (run == run[-1]) & (rank > 1)
            waiting.append((doc[undecided], place[undecided]))
        key, document, seen = (int(high[-1]), int(low[-1])), doc[-1], int(total[-1])
    if key is not None:
        yield from (rows(*part, key) for part in waiting)
        yield rows([keeper], None, key, seen)


def _bitmaps(dropped: Iterator[pd.Series]) -> Iterator[pd.Series]:
    def pack(numbers: np.ndarray) -> bytes:
        keep = np.ones(-(-(int(max(numbers)) + 1) // 8) * 8, bool)
        keep[np.asarray(numbers, np.int64)] = False
        return zlib.compress(np.packbits(keep).tobytes())

    for numbers in dropped:
        yield numbers.map(pack)


def repeated_line_bitmaps(documents: DataFrame, id_column: str = "doc_id", text: str = "text", least_length: int = 40, least_documents: int = 5, keep_last: bool = False) -> DataFrame:
    """Which lines each document keeps, for the documents that lose any.

    Lines of at least ``least_length`` characters that stand in at least
    ``least_documents`` documents go, except in the document with the least id,
    or the greatest with ``keep_last``, which keeps all its copies. Shorter and
    blank lines stay.

    Returns the id (whole numbers), ``text_crc32``, ``n_dropped`` and ``keep``:
    a bit for each line, the first line highest, compressed with zlib. Lines
    beyond the last bit stay. Null and empty texts have no lines to lose.
    Documents without an id are left out. Rows with one id count as one
    document; if their texts differ, ``text_crc32`` says whose bitmap it is.
    """
    rows = documents.select(F.col(id_column).cast("long").alias("document"), F.crc32(text).alias("crc"), F.col(text).alias("text")).dropna()

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                row, number, high, low = line_keys(part["text"], least_length)
                place = (part["crc"].to_numpy()[row] << _LINE_BITS) | number
                yield pa.record_batch([pa.array(high), pa.array(low), part["document"].take(pa.array(row)), pa.array(place)], ["high", "low", "document", "place"])

    lines = rows.mapInArrow(keys, "high long, low long, document long, place long")
    order = [F.col("high"), F.col("low"), F.desc("document") if keep_last else F.asc("document")]
    ranged = lines.repartitionByRange(*order).sortWithinPartitions(*order)
    shared_dir(documents.sparkSession)
    found = ranged.mapInArrow(lambda batches: _decisions(batches, least_documents), "document long, place long, high long, low long, documents long").checkpoint()
    # at most two rows for each range
    keeper = (F.max if keep_last else F.min)("document").alias("keeper")
    borders = found.where("place is null").groupBy("high", "low").agg(F.sum("documents").alias("total"), keeper).where(F.col("total") >= least_documents)
    settled = found.where("place is not null and high is not null").join(F.broadcast(borders), ["high", "low"]).where("document <> keeper")
    dropped = found.where("high is null").select("document", "place").unionAll(settled.select("document", "place"))
    # copies of a row name the same lines
    numbers = F.collect_set(F.col("place").bitwiseAND(F.lit((1 << _LINE_BITS) - 1))).alias("numbers")
    by_text = dropped.groupBy(F.col("document").alias(id_column), F.shiftrightunsigned("place", _LINE_BITS).alias("text_crc32")).agg(numbers)
    return by_text.select(id_column, "text_crc32", F.size("numbers").cast("long").alias("n_dropped"), F.pandas_udf(_bitmaps, "binary")("numbers").alias("keep"))


def _kept_lines(columns: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    def cut(text: str | None, keep: bytes | None) -> str | None:
        if text is None or keep is None:
            return text
        bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))
        return "\n".join(line for i, line in enumerate(text.split("\n")) if i >= len(bits) or bits[i])

    for texts, keeps in columns:
        yield pd.Series([cut(*pair) for pair in zip(texts, keeps, strict=True)], dtype=object)


def drop_repeated_lines(documents: DataFrame, bitmaps: DataFrame, id_column: str = "doc_id", text: str = "text", name: str = "n_dropped") -> DataFrame:
    """Documents without the lines that their bitmaps drop, and how many those were.

    All rows and other columns stay; a column called ``name`` is replaced. A
    null text stays null, and a text that loses every line is empty.
    """
    documents = documents.drop(name)
    found = bitmaps.select(F.col(id_column).alias("__id"), F.col("text_crc32").alias("__crc"), F.col("n_dropped").alias("__n"), F.col("keep").alias("__keep"))
    joined = documents.join(found, (F.col(id_column).cast("long") == F.col("__id")) & (F.crc32(text) == F.col("__crc")), "left")
    cut = F.pandas_udf(_kept_lines, "string")(F.when(F.col("__keep").isNotNull(), F.col(text)), "__keep")  # other texts don't go through Python
    return joined.withColumn(text, F.coalesce(cut, text)).withColumn(name, F.coalesce("__n", F.lit(0))).select(*documents.columns, name)


def repeated_lines_report(spark, tables: str) -> DataFrame:
    """For each document: its lines, how many of them later documents repeat, and a digest of the others."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", (F.regexp_count("text", F.lit("\n")) + 1).alias("n_lines"))
    kept = drop_repeated_lines(documents, repeated_line_bitmaps(documents, keep_last=True))
    return kept.select("doc_id", F.coalesce("n_lines", F.lit(1)).cast("long").alias("n_lines"), "n_dropped", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))
