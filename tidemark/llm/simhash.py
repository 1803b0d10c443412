"""SimHash fingerprints and the search for those within a Hamming radius, in DataFrame operations only.

Each word votes on 60 bits with its hash, longer words with more weight. Five
counters of 12 bits share one sum, so 12 sums hold the votes of a few words;
the few are chosen so that no counter can overflow.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BITS, _WIDTH = 60, 12
#: 128 words of the largest weight, 31, fit in a counter.
_CHUNK_BITS = 7


def fingerprints(texts: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Replaces the text column by the 60-bit fingerprint (a whole number) of each whole text; equal texts have equal ones.

    Words are separated by white space, in lower case. A null or wordless text
    has fingerprint 0. The other columns stay; rows that are equal in all of
    them and in their text come back once. A column called ``name`` in the
    input is replaced.
    """
    others = [c for c in texts.columns if c not in (text, name)]
    keys = [F.col(f"`{c}`") for c in others]
    row = next(n for n in ("row", *(f"row_{i}" for i in range(len(others) + 1))) if n not in others)
    words = texts.select(*keys, F.xxhash64(text).alias(row), F.posexplode(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+")).alias("at__", "word__"))
    size = F.least(F.octet_length("word__"), F.lit(6))
    votes = words.select(*keys, row, F.shiftright("at__", _CHUNK_BITS).alias("chunk__"), F.xxhash64("word__").alias("h__"), F.least(size * size, F.lit(31)).cast("long").alias("w__"))
    # sum i counts the votes on bits i, i + 12, i + 24, i + 36 and i + 48
    lanes = F.lit(sum(1 << i for i in range(0, _BITS, _WIDTH))).cast("long")
    sums = [F.sum(F.shiftrightunsigned("h__", i).bitwiseAND(lanes) * F.col("w__")).alias(f"s__{i}") for i in range(_WIDTH)]
    summed = votes.groupBy(*keys, row, "chunk__").agg(F.sum("w__").alias("all__"), *sums)
    packed = summed.select(*keys, row, "all__", F.posexplode(F.array(*(f"s__{i}" for i in range(_WIDTH)))).alias("i__", "s__"))
    places = range(0, _BITS, _WIDTH)
    counter = [F.sum(F.shiftrightunsigned("s__", p).bitwiseAND(F.lit((1 << _WIDTH) - 1).cast("long"))).alias(f"b__{p}") for p in places]
    counted = packed.groupBy(*keys, row, "i__").agg(F.sum("all__").alias("all__"), *counter)
    signs = [F.when(F.col(f"b__{p}") * 2 > F.col("all__"), F.lit(1 << p)).otherwise(F.lit(0)).cast("long") for p in places]
    bits = F.call_function("shiftleft", reduce(Column.bitwiseOR, signs), F.col("i__"))
    return counted.groupBy(*keys, row).agg(F.bit_or(bits).alias(name)).drop(row)


def likeness(a: Column, b: Column) -> Column:
    """The share of bits in which two fingerprints agree."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / F.lit(float(_BITS))


def near_fingerprints(queries: DataFrame, prints: DataFrame, radius: int = 3, name: str = "fingerprint") -> DataFrame:
    """Finds, for each different query fingerprint, all different ones in ``prints`` that differ in at most ``radius`` bits.

    Of ``radius + 2`` blocks of bits at least two agree, so a table for every
    pair of blocks, keyed by their bits, finds all of them; a pair of
    fingerprints counts in the first table in which it meets; a radius of up to
    4 leaves room for the tables' numbers. Returns
    ``fingerprint``, ``near`` and ``distance``. Null fingerprints match nothing.
    """
    if not 0 <= radius <= 4:
        raise ValueError("the radius must be from 0 to 4")
    blocks = radius + 2
    cuts = [_BITS * i // blocks for i in range(blocks + 1)]
    masks = [((1 << high) - (1 << low)) for low, high in zip(cuts, cuts[1:])]
    tables = [F.lit(masks[i] | masks[j]).cast("long") for i, j in combinations(range(blocks), 2)]

    def filed(rows: DataFrame, out: str) -> DataFrame:
        # the number of the table stands in the bits that fingerprints leave free
        keys = F.array(*(F.col(out).bitwiseAND(mask) + F.lit((i << _BITS) - (1 << 64 if i > 7 else 0)).cast("long") for i, mask in enumerate(tables)))
        return rows.select(F.col(name).alias(out)).where(F.col(out).isNotNull()).distinct().select(out, F.explode(keys).alias("key"))

    difference = F.col("fingerprint").bitwiseXOR(F.col("near"))
    first = F.coalesce(*(F.when(difference.bitwiseAND(mask) == 0, F.lit(i)) for i, mask in enumerate(tables)))
    a, b = filed(queries, "fingerprint").alias("a"), filed(prints, "near").alias("b")
    meet = (F.col("a.key") == F.col("b.key")) & (F.bit_count(difference) <= radius) & (first == F.shiftrightunsigned("a.key", _BITS))
    return a.join(b, meet).select("fingerprint", "near", F.bit_count(difference).alias("distance"))
