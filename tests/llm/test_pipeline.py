"""Each stage of the corpus pipeline alone, on rows that repeat and columns named like its own."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as stages

PASSAGE = " ".join(f"shared{i}" for i in range(60))


def _own(key, size=60):
    return " ".join(f"w{key}x{i}" for i in range(size))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up labels, benchmark items and training texts; the word that stands for abuse is invented."""
    place = f"file://{tmp_path_factory.mktemp('tables')}"
    rows = [(i, f"{_own(i % 7, 20)} {'vexor vexor' if i % 2 else 'calm words'} {_own(i % 5, 10)}", i % 2, float(i % 3 > 0)) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality double")
    table.select("doc_id", "text").write.parquet(f"{place}/documents.parquet")
    table.select("doc_id", "toxic", "quality").write.parquet(f"{place}/labels.parquet")
    spark.createDataFrame([(1, _own("bench", 12))], "item_id long, text string").write.parquet(f"{place}/benchmark.parquet")
    return place


def _documents(spark, rows):
    named = spark.createDataFrame(rows, "doc_id long, text string")
    return named.select("*", F.lit(0).alias("n_chars"), *(F.lit(f"own {n}").alias(n) for n in ("toxicity", "repeats", "contamination", "class_id", "rows")))


def _kept(spark, tables, stage, rows):
    docs = _documents(spark, rows)
    found = stage(spark, docs, tables)
    assert found.columns == docs.columns
    assert found.where("toxicity <> 'own toxicity' or repeats <> 'own repeats' or contamination <> 'own contamination'").count() == 0
    assert stage(spark, docs.limit(0), tables).count() == 0
    return sorted(((r["doc_id"], r["text"]) for r in found.collect()), key=str)


def test_toxic_documents_go(spark, tables):
    clean = [(1, _own(1, 20) + " calm words"), (1, _own(1, 20) + " calm words"), (2, None), (None, "calm words")]
    found = _kept(spark, tables, stages.drop_toxic, [*clean, (3, _own(2, 20) + " vexor vexor")])
    assert [r for r in found if r[0] != 2] == sorted((r for r in clean if r[0] != 2), key=str)


def test_one_document_of_each_group_stays(spark, tables):
    a, b = _own("a"), _own("b")
    rows = [(5, a), (5, a), (6, a), (7, a + " end"), (8, b), (8, _own("c")), (9, None), (9, None), (None, a), (None, a), (10, "")]
    assert _kept(spark, tables, stages.drop_near_copies, rows) == sorted([(5, a), (8, b), (8, _own("c")), (9, None), (None, a), (None, a), (10, "")], key=str)


def test_earlier_passages_are_cut(spark, tables):
    rows = [(1, PASSAGE), (2, f"{PASSAGE} {_own(2)}"), (3, PASSAGE), (4, None), (5, _own(5)), (5, _own(5))]
    assert _kept(spark, tables, stages.cut_repeated_passages, rows) == sorted([(1, PASSAGE), (2, _own(2)), (4, None), (5, _own(5)), (5, _own(5))], key=str)
    docs = _documents(spark, rows)
    assert stages.cut_repeated_passages(spark, docs, tables).where("n_chars <> length(text)").count() == 0
    assert stages.cut_repeated_passages(spark, docs.drop("n_chars"), tables).count() == 5


def test_documents_with_benchmark_passages_go(spark, tables):
    rows = [(1, f"{_own(1)} {_own('bench', 12)}"), (2, _own("bench", 9)), (3, None), (3, None)]
    assert _kept(spark, tables, stages.drop_benchmark_leaks, rows) == sorted(rows[1:], key=str)


def test_whole_pipeline_keeps_the_text_of_clean_documents(spark, tables):
    packed = stages.run(spark, tables)
    assert packed.where("text like '%vexor%'").count() == 0 and packed.count() > 0
