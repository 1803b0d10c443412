"""Joins documents whose sets of word n-grams are alike, with bands of MinHash values.

Every band, here called a tree, files a document under one hash of several
MinHash values. Documents that share it in any tree are candidates. The number
of values is the largest with which sets at the threshold meet with the wanted
probability; it depends on the settings, not on the data. All candidates are
then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrays import Sequence, list_column, mix, ranges, separators, slices, text_bytes, word_codes, words
from tidemark.llm.components import connected_components
from tidemark.session import new_run_root

_SPACE = separators((0x20, 0x20), (0x09, 0x0D))
#: Sets that are compared with one another in one piece; larger groups are compared piece by piece.
_PIECE = 1000


def prefix_length(threshold: float, trees: int, recall: float, longest: int = 16) -> int:
    """The longest prefix with which sets of that similarity meet in one of the trees with probability ``recall``."""
    for length in range(longest, 1, -1):
        if 1 - (1 - threshold**length) ** trees >= recall:
            return length
    return 1


def shingles(column: pa.Array | pa.ChunkedArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and the offset of each row's; a shorter text is one run."""
    data, offsets = text_bytes(column)
    starts, ends, firsts = words(data, offsets, _SPACE)
    counts = np.diff(firsts)
    grams = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    begin = ranges(firsts[:-1], grams)
    end = begin + np.repeat(np.minimum(counts, size), grams)
    return Sequence(word_codes(data, starts, ends)).hashes(begin, end), np.append(0, np.cumsum(grams))


def _distinct(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values without repeats within a row, sorted, and the row of each."""
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    order = np.lexsort((values, row))
    values, row = values[order], row[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (row[1:] != row[:-1])
    return values[new], row[new]


def _set_hashes(values: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    sums = np.append(np.uint64(0), np.cumsum(mix(values)))
    return mix(np.diff(sums[np.searchsorted(row, np.arange(rows + 1))]))


def _signatures(documents: DataFrame, id_column: str, text: str, size: int, trees: int, depth: int) -> DataFrame:
    factors = np.random.default_rng(11).integers(0, 2**32, (trees, depth, 2), dtype=np.uint32) | np.uint32(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                values, row = _distinct(*shingles(part[text], size))
                full, first = np.unique(row, return_index=True)
                high = (values >> np.uint64(32)).astype(np.uint32)
                keys = np.zeros((len(full), trees), np.uint64)
                for tree in range(trees if len(full) else 0):
                    for factor, plus in factors[tree]:
                        keys[:, tree] = mix(keys[:, tree] + np.minimum.reduceat(high * factor + plus, first) + np.uint64(tree + 1))
                sets = _set_hashes(values, row, len(part)).view(np.int64)
                has = np.zeros(len(part), np.int64)
                has[full] = trees
                yield pa.record_batch([part[id_column].cast(pa.int64()), pa.array(sets, mask=has == 0), list_column(pa.array(keys.ravel().view(np.int64)), has)], ["id", "set", "prefixes"])

    return documents.select(id_column, text).mapInArrow(sign, "id long, set long, prefixes array<long>")


def _compare(size: int, threshold: float):
    def similar(a: np.ndarray, a_row: np.ndarray, rows: int) -> np.ndarray:
        """Which rows are alike, from shared values of all pairs, a few thousand values at a time."""
        counts = np.bincount(a_row, minlength=rows)
        _, column, seen = np.unique(a, return_inverse=True, return_counts=True)
        shared = seen[column] > 1
        column, row = np.unique(column[shared], return_inverse=True)[1], a_row[shared]
        both, order = np.zeros((rows, rows), np.float32), np.argsort(column, kind="stable")
        column, row = column[order], row[order]
        width = 4096
        for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
            low, high = np.searchsorted(column, [first, first + width])
            part = np.zeros((rows, min(width, int(column[high - 1]) - first + 1)), np.float32)
            part[row[low:high], column[low:high] - first] = 1
            both += part @ part.T
        alike = both >= threshold * (counts[:, None] + counts - both) - 1e-6
        np.fill_diagonal(alike, False)
        return alike

    def compare(table: pa.Table) -> pa.Table:
        """Links of each set with the other sets of its group, and the least set it is connected to there."""
        out = []
        table = table.sort_by([("component", "ascending"), ("piece", "ascending"), ("other", "ascending")])
        keys = np.stack([table[c].to_numpy() for c in ("component", "piece", "other")], 1)
        cuts = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(1)))
        for low, high in zip(cuts, np.append(cuts[1:], len(keys)), strict=True):
            group = table.slice(low, high - low)
            sets = group["set"].to_numpy()
            values, row = _distinct(*shingles(group["text"], size))
            # an id that stands for several rows brings texts of other sets along, or one text twice
            right = np.flatnonzero(_set_hashes(values, row, len(sets)).view(np.int64) == sets)
            right = right[np.sort(np.unique(sets[right], return_index=True)[1])]
            place = np.full(len(sets), -1)
            place[right] = np.arange(len(right))
            inside = place[row] >= 0
            alike = similar(values[inside], place[row[inside]], len(right))
            own, sets = group["own"].to_numpy()[right], sets[right]
            if keys[low, 1] != keys[low, 2]:
                alike &= own[:, None] != own
            least = sets.copy()
            while len(sets):
                lower = np.minimum(least, np.where(alike, least, np.iinfo(np.int64).max).min(1))
                if (lower == least).all():
                    break
                least = lower
            out.append((sets, alike @ group["copies"].to_numpy()[right], least))
        names = ("set", "links", "least")
        return pa.table({n: pa.array(np.concatenate(c).astype(np.int64)) for n, c in zip(names, zip(*out, strict=True), strict=True)})

    return compare


def similar_documents(documents: DataFrame, id_column: str = "doc_id", text: str = "text", size: int = 5, threshold: float = 0.8, trees: int = 24, recall: float = 0.995) -> DataFrame:
    """Finds all documents whose sets of ``size``-word runs have a Jaccard similarity of ``threshold`` or more.

    Returns a row for each document: its id, ``class_id`` (the least id among
    all documents connected to it by such links) and ``n_links`` (how many other
    documents are that similar). Documents with equal sets are compared once and
    counted as often as they occur. Groups too large for one piece are compared
    piece by piece, so no task holds a whole group and no link is dropped.

    A text of fewer words than ``size`` has itself as its only run. Null and
    empty texts have none and are linked to nothing: their class is their own
    id. Rows with equal ids are texts of their own in one class with all that
    links to either. Ids must be whole numbers; a null id never names a class
    that has another.
    """
    spark = documents.sparkSession
    depth = prefix_length(threshold, trees, recall)
    place = new_run_root(spark, "similarity")
    _signatures(documents, id_column, text, size, trees, depth).write.parquet(f"{place}/signatures")
    signed = spark.read.parquet(f"{place}/signatures")
    sets = signed.where("set is not null").groupBy("set").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    filed = signed.where("set is not null").select("set", F.explode("prefixes").alias("prefix"))
    # each trie node ties its sets to the least of them
    nodes = filed.groupBy("prefix").agg(F.min("set").alias("a"), F.max("set").alias("most")).where("a < most")
    tied = filed.join(nodes, "prefix").where("set <> a").select("a", F.col("set").alias("b"))
    met = connected_components(tied)
    met = met.unionAll(met.select("component", "component").distinct().toDF("node", "component"))
    pieces = met.groupBy("component").agg(F.ceil(F.count("*") / _PIECE).alias("pieces"))
    own = F.pmod(F.xxhash64("node"), F.col("pieces"))
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1))
    asked = met.join(pieces, "component").select(F.col("node").alias("set"), "component", own.alias("own"), others.alias("with"))
    asked = asked.join(sets, "set").select("id", "set", "copies", "component", "own", F.least("own", "with").alias("piece"), F.greatest("own", "with").alias("other"))
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions")) * 4
    dealt = texts.join(asked, "id").withColumn("part", F.pmod(F.xxhash64("component", "piece", "other"), F.lit(parts)))
    dealt.groupBy("part").applyInArrow(_compare(size, threshold), "set long, links long, least long").write.parquet(f"{place}/links")
    links = spark.read.parquet(f"{place}/links")
    classes = connected_components(links.select(F.col("set").alias("a"), F.col("least").alias("b")))
    found = (
        sets.join(links.groupBy("set").agg(F.sum("links").alias("links")), "set", "left")
        .join(classes.withColumnRenamed("node", "set"), "set", "left")
        .select("set", F.coalesce("component", "set").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "id")
    )
    first = found.groupBy("component").agg(F.min("id").alias("class_id"))
    known = found.join(first, "component").select("set", "class_id", "n_links")
    return signed.join(known, "set", "left").select(F.col("id").alias(id_column), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def similar_documents_report(spark, tables: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return similar_documents(spark.read.parquet(f"{tables}/documents.parquet"))
