"""Passages found by the shard indexes against plain searches over all windows."""

import random
from collections import Counter

import pytest

from tidemark.llm.substring_index import remove_earlier_passages
from tidemark.llm.suffix_dedup import remove_repeated_bytes


@pytest.fixture(scope="module")
def texts():
    """Made-up documents that share passages, one of them very common, some within themselves."""
    pick = random.Random(5)
    words = [f"w{i}" for i in range(60)]
    passages = [" ".join(pick.choices(words, k=pick.randint(5, 40))) for _ in range(12)]
    made = [" ".join(passages[0] if pick.random() < 0.4 else pick.choice(passages) if pick.random() < 0.5 else " ".join(pick.choices(words, k=20)) for _ in range(pick.randint(0, 6))) for _ in range(80)]
    return list(enumerate([*made, made[3], made[3], ""]))


def test_bytes_match_brute_force(spark, texts):
    length = 40
    seen = Counter(t[i : i + length] for _, t in texts for i in range(len(t) - length + 1))
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    found = {r["doc_id"]: r for r in remove_repeated_bytes(documents, length=length).collect()}
    for key, text in texts:
        gone = [any(seen[text[s : s + length]] > 1 for s in range(max(0, i - length + 1), min(i, len(text) - length) + 1)) for i in range(len(text))]
        assert bytes(found[key]["kept"]).decode() == "".join(c for c, g in zip(text, gone) if not g)
        assert sum(c["end"] - c["start"] for c in found[key]["cuts"]) == sum(gone)


def test_first_copy_can_stay(spark):
    passage = "a passage of exactly that many characters" * 2
    documents = spark.createDataFrame([(1, passage), (2, "before " + passage), (3, passage + " after")], "doc_id long, text string")
    kept = {r["doc_id"]: bytes(r["kept"]).decode() for r in remove_repeated_bytes(documents, length=60, keep_first=True).collect()}
    assert kept == {1: passage, 2: "before ", 3: " after"}


def test_words_match_brute_force(spark, texts):
    length, first = 6, {}
    for key, text in texts:
        words = text.split()
        for i in range(len(words) - length + 1):
            first.setdefault(tuple(words[i : i + length]), key)
    found = {r["doc_id"]: r["repeats"] for r in remove_earlier_passages(spark.createDataFrame(texts, "doc_id long, text string"), length=length).collect()}
    for key, text in texts:
        words = text.split()
        gone = set()
        for i in range(len(words) - length + 1):
            if first[tuple(words[i : i + length])] < key:
                gone.update(range(i, i + length))
        assert (found[key]["n_words"], found[key]["n_removed"]) == (len(words), len(gone))
        assert found[key]["kept"] == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_odd_rows(odd_documents, no_documents):
    rows = remove_earlier_passages(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    assert {r["source"] for r in rows if r["doc_id"] == 7} == {"e"} and all(r["slice"] == 1 for r in rows)
    assert [r["repeats"]["n_removed"] for r in rows if r["doc_id"] == 7] == [14, 14]
    assert [r["text"] for r in rows if r["doc_id"] == 1] == [None]
    assert remove_repeated_bytes(odd_documents).count() == odd_documents.count()
    assert remove_earlier_passages(no_documents).count() == remove_repeated_bytes(no_documents).count() == 0
