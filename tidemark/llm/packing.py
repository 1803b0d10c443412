"""Packs documents into training sequences of several permitted lengths by best fit.

Best fit decreasing needs to know only how many pieces of each length there
are, so the plan is made on those counts: bins that are alike are handled
together, as a range of bin numbers. The pieces then find their places by their
rank among pieces of the same length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Permitted lengths in characters, with the cost of a sequence of each.
LENGTHS = {2048: 2048.0, 4096: 4096.0, 8192: 8192.0, 16384: 16384.0}


@dataclass(frozen=True)
class Placement:
    """Pieces of one length, from a rank on: ``per_bin`` of them in each bin from ``bin`` on, the first at ``offset``."""

    length: int
    rank: int
    bin: int
    per_bin: int
    offset: int


def plan_bins(counts: Mapping[int, int], costs: Mapping[int, float] = LENGTHS) -> list[Placement]:
    """Places all pieces, the longest first, each in the open bin that it fills best.

    counts: number of pieces by length; none is longer than the longest bin.
    costs: permitted bin lengths and what a bin of each costs. If no open bin
        has room, the length opened is the one with the least cost for each
        unit that this and the still shorter pieces can be expected to fill.
    """
    lengths = np.array(sorted(counts), np.int64)
    volume = np.append(0, np.cumsum([n * counts[n] for n in lengths.tolist()]))
    room: dict[int, list[tuple[int, int, int]]] = {}  # free units -> (first bin, number of bins, units filled)
    free: list[int] = []
    plan, opened = [], 0

    def keep(left: int, first: int, bins: int, filled: int) -> None:
        if left and bins:
            if left not in room:
                room[left] = []
                insort(free, left)
            room[left].append((first, bins, filled))

    def cost(size: int, length: int, left: int) -> tuple[float, int]:
        own = min(left, size // length) * length
        bins = -(-left * length // own)
        shorter = int(volume[np.searchsorted(lengths, min(size - own, length - 1), "right")])
        return costs[size] / (own + min(size - own, shorter / bins)), -size

    for length in reversed(lengths.tolist()):
        rank, left = 0, counts[length]
        while left:
            place = bisect_left(free, length)
            if place < len(free):
                space = free[place]
                first, bins, filled = room[space].pop()
                if not room[space]:
                    del room[space]
                    free.pop(place)
            else:
                space = min((s for s in costs if s >= length), key=lambda s: cost(s, length, left))
                first, bins, filled = opened, -(-left // (space // length)), 0
                opened += bins
            each = space // length
            full = min(bins, left // each)
            if full:
                plan.append(Placement(length, rank, first, each, filled))
                keep(space - each * length, first, full, filled + each * length)
                rank, left = rank + full * each, left - full * each
            if full < bins and left:  # fewer than fill one more bin
                plan.append(Placement(length, rank, first + full, each, filled))
                keep(space - left * length, first + full, 1, filled + left * length)
                full, left = full + 1, 0
            keep(space, first + full, bins - full, filled)
    return plan


def pack_documents(documents: DataFrame, costs: Mapping[int, float] = LENGTHS, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Packs all texts into sequences and returns the sequences.

    A text longer than the longest permitted length is cut into pieces of that
    length and a rest. Every sequence gets the shortest permitted length that
    holds its contents: ``sequence_id``, ``sequence_length``, ``n_chars``,
    ``text`` (the pieces, one after another) and ``pieces`` (offset in the
    sequence, id, start in the document, length), in order. Lengths count
    characters. All characters of all texts are in exactly one sequence; null
    and empty texts have none. Rows with equal or null ids are packed each for
    themselves. Other columns are not used.

    What the driver plans with is one count for each length up to the longest
    permitted one, whatever the size of the corpus.
    """
    spark, longest = documents.sparkSession, max(costs)
    salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("chars") - 1, F.lit(longest).cast("long")))
    pieces = (
        documents.select(F.col(id_column).alias("doc_id"), F.col(text).alias("text"), F.length(text).cast("long").alias("chars"))
        .where("chars > 0")
        .select("doc_id", "text", "chars", cuts.alias("start"))
        .select("doc_id", "start", F.least(F.lit(longest), F.col("chars") - F.col("start")).alias("length"), F.expr(f"if(chars <= {longest}, text, substring(text, cast(start + 1 as int), {longest}))").alias("text"))
        .withColumn("salt", F.pmod(F.xxhash64("doc_id", "start"), F.lit(salts)))
    )
    # a length that very many pieces have is ranked in parts, which follow one another
    parts = pieces.groupBy("length", "salt").agg(F.count("*").alias("n")).select("length", "salt", "n", (F.sum("n").over(Window.partitionBy("length").orderBy("salt")) - F.col("n")).alias("before"))
    counts = {r["length"]: r["n"] for r in parts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = sorted(plan_bins(counts, costs), key=lambda p: (p.length, p.rank))
    shared = spark.sparkContext.broadcast(np.array([(p.length, p.rank, p.bin, p.per_bin, p.offset) for p in plan], np.int64).reshape(-1, 5))

    @F.pandas_udf("bin long, offset long")
    def placed(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        table = shared.value
        at = np.searchsorted((table[:, 0] << 44) + table[:, 1], (length.to_numpy() << 44) + rank.to_numpy(), "right") - 1
        _, first, bins, each, offset = table[at].T
        past = rank.to_numpy() - first
        return pd.DataFrame({"bin": bins + past // each, "offset": offset + past % each * length.to_numpy()})

    order = Window.partitionBy("length", "salt").orderBy("doc_id", "start", F.xxhash64("text"))
    ranked = pieces.withColumn("rank", F.row_number().over(order) - 1).join(parts.drop("n"), ["length", "salt"])
    found = ranked.withColumn("place", placed("length", F.col("rank") + F.col("before")))
    piece = F.struct(F.col("place.offset").alias("offset"), "doc_id", "start", "length", "text")
    sequences = found.groupBy(F.col("place.bin").alias("sequence_id")).agg(F.sort_array(F.collect_list(piece)).alias("pieces"), F.sum("length").alias("n_chars"))
    fitting = F.coalesce(*(F.when(F.col("n_chars") <= size, F.lit(size)) for size in sorted(costs)))
    return sequences.select(
        "sequence_id", fitting.cast("long").alias("sequence_length"), "n_chars", F.array_join("pieces.text", "").alias("text"), F.transform("pieces", lambda p: p.dropFields("text")).alias("pieces")
    )


def packed_sequences(spark, tables: str) -> DataFrame:
    """The whole corpus as training sequences of 2,048 to 16,384 characters."""
    return pack_documents(spark.read.parquet(f"{tables}/documents.parquet"))
