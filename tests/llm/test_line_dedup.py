"""Lines that recur in many documents, against a plain version."""

import random
import zlib
from collections import defaultdict

import pytest

from tidemark.llm.line_dedup import drop_repeated_lines, repeated_line_bitmaps

SPACE, LOWER = " \t\n\x0b\f\r", str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def without_repeats(rows, least_length, least_documents, last):
    """What each text should become."""
    key = lambda line: line.strip(SPACE).translate(LOWER)
    holders = defaultdict(set)
    for number, text in rows:
        if number is not None:
            for line in (text or "").split("\n"):
                holders[key(line)].add(number)
    stays = lambda number, k: number is None or len(k) < least_length or len(holders[k]) < least_documents or (max if last else min)(holders[k]) == number
    return sorted((str(n), t if t is None else "\n".join(line for line in t.split("\n") if stays(n, key(line)))) for n, t in rows)


@pytest.mark.parametrize("last", [False, True])
def test_common_lines_stay_in_one_document(spark, last):
    pick = random.Random(5)
    # made-up lines: one in nearly every document, some in a few, with other cases, spaces and alphabets
    lines = ["A line that nearly every document has", "the same line in a few of them ", "жжж строка, которая повторяется", "short", "", " \t"]
    rows = []
    for number in range(400):
        own = [pick.choice(lines[1:]) for _ in range(pick.randint(0, 4))] + [f"a line of document {number} alone", f"one in seven has it {number % 57}"]
        own += [pick.choice([lines[0], lines[0].upper(), f"\t{lines[0]}  "])] * pick.randint(0, 3)
        pick.shuffle(own)
        rows.append((number, "\n".join(own)))
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = drop_repeated_lines(documents, repeated_line_bitmaps(documents, least_length=12, least_documents=5, keep_last=last))
    assert sorted((str(r["doc_id"]), r["text"]) for r in found.collect()) == without_repeats(rows, 12, 5, last)
    assert found.agg({"n_dropped": "sum"}).first()[0] == sum(t.count("\n") for _, t in rows) - sum(r["text"].count("\n") for r in found.collect())


def test_lines_of_odd_rows(spark, odd_documents, no_documents):
    found = drop_repeated_lines(odd_documents, repeated_line_bitmaps(odd_documents, least_documents=2))
    assert found.columns == [*odd_documents.columns, "n_dropped"]
    got = sorted((str(r["doc_id"]), r["text"]) for r in found.collect())
    assert got == without_repeats([(r["doc_id"], r["text"]) for r in odd_documents.collect()], 40, 2, False)
    assert repeated_line_bitmaps(no_documents).count() == drop_repeated_lines(no_documents, repeated_line_bitmaps(no_documents)).count() == 0


def test_texts_that_share_an_id_have_their_own_bitmaps(spark):
    common = "made-up line that all of the documents share"
    rows = [(1, common), (2, f"first\n{common}"), (2, f"{common}\nsecond\nthird"), (3, common)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    bitmaps = repeated_line_bitmaps(documents, least_documents=3)
    assert sorted((r["doc_id"], r["n_dropped"], zlib.decompress(r["keep"])[0] >> 6) for r in bitmaps.collect()) == [(2, 1, 0b01), (2, 1, 0b10), (3, 1, 0b01)]
    assert sorted((r["doc_id"], r["text"]) for r in drop_repeated_lines(documents, bitmaps).collect()) == [(1, common), (2, "first"), (2, "second\nthird"), (3, "")]
