"""Similar documents, benchmark passages, toxicity, packing and fingerprints."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.decontamination import mark_benchmark_passages
from tidemark.llm.packing import LENGTHS, pack_documents, plan_bins
from tidemark.llm.similarity_join import similar_documents
from tidemark.llm.simhash import fingerprints, near_fingerprints
from tidemark.llm.toxicity import fit_chain, score_toxicity


def test_similar_documents_match_brute_force(spark):
    pick, made = random.Random(3), []
    for group in range(12):  # made-up documents, each with edited copies
        words = [f"g{group}w{pick.randint(0, 300)}" for _ in range(120)]
        for _ in range(5):
            copy = list(words)
            for _ in range(pick.randint(0, 4)):
                copy[pick.randrange(len(copy))] = f"new{pick.random()}"
            made.append(" ".join(copy))
    made += [made[0], "two words", "two words"]
    sets = [{tuple(t.split()[i : i + 5]) for i in range(max(1, len(t.split()) - 4))} for t in made]
    linked = [[j for j, b in enumerate(sets) if j != i and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]
    found = {r["doc_id"]: r for r in similar_documents(spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")).collect()}
    assert [found[i]["n_links"] for i in range(len(made))] == [len(x) for x in linked]
    for i, others in enumerate(linked):
        assert all(found[i]["class_id"] == found[j]["class_id"] <= i for j in others)


def test_similarity_of_odd_rows(odd_documents, no_documents):
    found = similar_documents(odd_documents).where("doc_id is not null").collect()
    assert sorted((r["doc_id"], r["class_id"], r["n_links"]) for r in found) == [(1, 1, 0), (2, 2, 0), (3, 3, 0), (4, 4, 0), (5, 5, 0), (6, 6, 2), (7, 6, 2), (7, 6, 2)]
    assert similar_documents(no_documents).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(5, 5)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)}


def test_benchmark_passages(spark, odd_documents, no_documents):
    items = spark.createDataFrame([(1, "SAME words, again and again: until the end of the line"), (2, "one"), (3, ""), (None, "one"), (4, None)], "item_id long, text string")
    for block in (1 << 20, 30):  # a small block makes several passes
        found = mark_benchmark_passages(odd_documents, items, block_bytes=block).collect()
        hits = {r["doc_id"]: ([tuple(s) for s in r["contamination"]["hits"]], r["contamination"]["items"]) for r in found}
        assert len(found) == odd_documents.count()
        assert hits[6] == hits[7] == ([(1, 12)], [1]) and hits[4] == ([(0, 1)], [2]) and hits[1] == hits[5] == ([], [])
    assert mark_benchmark_passages(no_documents, items).count() == 0
    assert mark_benchmark_passages(odd_documents, items.limit(0)).count() == odd_documents.count()


def test_benchmark_passages_match_brute_force(spark):
    pick, size = random.Random(6), 4
    # made-up texts over few words, so that windows recur, overlap and cross punctuation
    text = lambda n: "".join(pick.choice(["Ab", "ab", "c1", "é", "dd", "e"]) + pick.choice([" ", ", ", "\n", "-"]) for _ in range(n))
    items = [(i, text(pick.choice([0, 2, 3, 6, 9]))) for i in range(25)]
    rows = [(i, text(pick.randint(0, 60))) for i in range(60)]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r["contamination"] for r in mark_benchmark_passages(table, spark.createDataFrame(items, "item_id long, text string"), length=size).collect()}
    for key, document in rows:
        own, hit, seen = words(document), set(), set()
        for item, passage in items:
            of = words(passage)
            for window in [of[i : i + size] for i in range(max(1, len(of) - size + 1))] if of else []:
                for i in range(len(own) - len(window) + 1):
                    if own[i : i + len(window)] == window:
                        hit.update(range(i, i + len(window)))
                        seen.add(item)
        assert found[key]["n_words"] == len(own) and found[key]["items"] == sorted(seen)
        assert {w for s in found[key]["hits"] for w in range(s["start"], s["end"])} == hit


def test_toxicity_on_held_out_rows(spark, odd_documents):
    pick = random.Random(1)
    rows = []
    for i in range(600):  # made-up words stand for abuse and for junk
        junk, toxic = i % 5 == 0, i % 3 == 0
        words = [f"{pick.choice('bcdfg')}a{pick.choice('lmnrs')}{pick.choice('aeiou')}{pick.choice('bcdf')}" for _ in range(60)]
        words[:6] = pick.choices(["vexor", "vexing", "grumf"], k=6) * toxic or words[:6]
        words[20:40] = ["buy"] * 20 if junk else words[20:40]
        rows.append((i, " ".join(words), int(junk), int(toxic) if i % 50 else None))
    table = spark.createDataFrame(rows, "doc_id long, text string, junk int, toxic int")
    chain = fit_chain(table, table.where("doc_id < 400").select("doc_id", "junk", "toxic"), ("junk", "toxic"))
    held_out = score_toxicity(table.where("doc_id >= 400 and toxic is not null"), chain).select("toxic", F.col("toxicity.toxic").alias("p")).collect()
    assert np.mean([(r["p"] > 0.5) == bool(r["toxic"]) for r in held_out]) > 0.98
    scored = score_toxicity(odd_documents, chain)
    assert scored.where("toxicity.toxic between 0 and 1").count() == odd_documents.count()


def test_toxicity_tells_whole_words_in_any_script(spark):
    pick = random.Random(8)
    # made-up words that differ after their first letters only
    insult, harmless, other = "переворчун", "переворот", ["дом", "река", "поле", "лесной", "ветер", "город"]
    rows = [(i, " ".join([*pick.choices(other, k=20), *([insult] if i % 2 else [harmless]) * 2]), i % 2) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = score_toxicity(table, fit_chain(table, table.where("doc_id < 200").select("doc_id", "toxic"), ["toxic"]))
    assert scored.where("(toxicity.toxic > 0.5) <> (toxic = 1)").count() == 0


def test_toxicity_needs_labels_of_each_category(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([(4, 0, None), (6, 1, None)], "doc_id long, junk int, toxic int")
    for table, missing in ((labels, "for toxic"), (labels.limit(0), "for junk, toxic")):
        with pytest.raises(ValueError, match=missing):
            fit_chain(odd_documents, table, ("junk", "toxic"))
    assert score_toxicity(no_documents, fit_chain(no_documents, labels, ("junk", "toxic"))).count() == 0


def test_packing_keeps_every_character(spark, odd_documents, no_documents):
    packed = pack_documents(odd_documents, {64: 64.0, 256: 256.0}).collect()
    texts = [r["text"] for r in odd_documents.collect() if r["text"]]
    assert sum(len(r["text"]) for r in packed) == sum(map(len, texts))
    for row in packed:
        assert len(row["text"]) == row["n_chars"] <= row["sequence_length"]
        assert row["sequence_length"] == (64 if row["n_chars"] <= 64 else 256)
        for piece in row["pieces"]:
            part = row["text"][piece["offset"] : piece["offset"] + piece["length"]]
            assert any(t[piece["start"] : piece["start"] + piece["length"]] == part for t in texts)
    assert pack_documents(no_documents).count() == 0


def test_bins_hold_all_pieces_without_overlap():
    pick = random.Random(2)
    counts = {pick.randint(1, 16384): pick.randint(1, 50) for _ in range(300)}
    filled, placed = {}, dict.fromkeys(counts, 0)
    plan = sorted(plan_bins(counts, LENGTHS), key=lambda p: (p.length, p.rank))
    for p, after in zip(plan, [*plan[1:], None]):
        end = after.rank if after and after.length == p.length else counts[p.length]
        for n in range(end - p.rank):
            filled.setdefault(p.bin + n // p.per_bin, []).append((p.offset + n % p.per_bin * p.length, p.length))
            placed[p.length] += 1
    assert placed == counts
    for pieces in filled.values():
        pieces.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(pieces, pieces[1:])) and sum(pieces[-1]) <= 16384


def test_fingerprints_and_search(spark, odd_documents):
    prints = {r["doc_id"]: r["fingerprint"] for r in fingerprints(odd_documents.select("doc_id", "text")).collect()}
    assert prints[6] == prints[7] != 0 and prints[1] == prints[2] == prints[3] == 0
    pick = random.Random(4)
    values = [pick.getrandbits(60) for _ in range(40)]
    values += [v ^ sum(1 << b for b in pick.sample(range(60), pick.randint(0, 5))) for v in values]
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    found = {(r["fingerprint"], r["near"]) for r in near_fingerprints(table, table).collect()}
    assert found == {(a, b) for a in values for b in values if (a ^ b).bit_count() <= 3}


def test_fingerprints_match_plain_votes(spark):
    xxhash = pytest.importorskip("xxhash")
    pick = random.Random(9)
    # made-up words; the long text needs several counters for each bit
    rows = [(i, " ".join(pick.choice(["a", "Bee", "drei", "élan", "longer", "x" * 40]) + str(pick.randint(0, 9)) for _ in range(n))) for i, n in enumerate([1, 2, 7, 127, 128, 129, 3000])]
    found = {r["doc_id"]: r["fingerprint"] for r in fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for key, text in rows:
        votes = [0] * 60
        for word in text.lower().split():
            data = word.encode()
            for bit in range(60):
                votes[bit] += min(len(data) ** 2, 31) * (1 if xxhash.xxh64_intdigest(data, 42) >> bit & 1 else -1)
        assert found[key] == sum(1 << bit for bit, vote in enumerate(votes) if vote > 0)
