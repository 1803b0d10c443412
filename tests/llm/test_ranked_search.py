"""The best documents for each text, against a plain version that scores all of them."""

import math
import random
import re
from collections import Counter

from tidemark.llm.ranked_search import search_ranked, signature_index

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return Counter(TERM.findall((text or "").translate(LOWER)))


def ranked(documents, items, most):
    held = [(number, terms(text)) for number, text in documents]
    total, length = sum(1 for _, c in held if c), sum(c.total() for _, c in held)
    holders = Counter(t for _, c in held for t in c)
    result = []
    for item, text in items:
        scores = []
        for number, counts in held:
            longer = 75 + (25 * counts.total() * total) // length
            share = lambda n: (10**9 * n) // (1000 * n + 12 * longer)
            score = sum(k * math.floor(1000 * math.log((2 * total + 2) / (2 * holders[t] + 1))) * share(counts[t]) for t, k in terms(text).items() if t in counts)
            scores += [(-score, number)] if score > 0 else []
        result += [(item, rank, number, -score) for rank, (score, number) in enumerate(sorted(scores)[:most], 1)]
    return sorted(result)


def found(spark, documents, index, items, tmp_path, **options):
    index.write.parquet(str(tmp_path / "index"))
    return sorted(map(tuple, search_ranked(documents, spark.read.parquet(str(tmp_path / "index")), items, **options).collect()))


def test_best_documents_match_brute_force(spark, tmp_path):
    pick = random.Random(4)
    # made-up texts: a few words are very common, lengths differ widely, some texts are copies
    word = lambda: pick.choice("Übung of THE a") if pick.random() < 0.4 else f"w{int(pick.paretovariate(0.4)) % 3000}"
    texts = [" ".join(word() for _ in range(int(pick.paretovariate(0.7) * 8) % 3000)) for _ in range(600)]
    rows = list(enumerate([*texts, *texts[:40], None, "", "!"]))
    items = [(i, " ".join(word() for _ in range(pick.randint(1, 30)))) for i in range(25)] + [(25, texts[3]), (26, "nowhere"), (27, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = found(spark, documents, signature_index(documents), spark.createDataFrame(items, "item_id long, text string"), tmp_path, most=7, block_bytes=1500)
    assert got == ranked(rows, items, 7)


def test_search_of_odd_rows(spark, odd_documents, no_documents, tmp_path):
    items = spark.createDataFrame([(1, "the same WORDS wort"), (1, "the same WORDS wort"), (None, "one"), (2, "")], "item_id long, text string")
    got = found(spark, odd_documents, signature_index(odd_documents), items, tmp_path)
    assert [r[:2] for r in got] == [(1, 1), (1, 2), (1, 3), (1, 4)] and sorted(r[2] for r in got) == [5, 6, 7, 7]
    assert found(spark, no_documents, signature_index(no_documents), items, tmp_path / "none") == []
