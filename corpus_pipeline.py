"""Turns raw documents into training sequences, stage by stage.

Toxic documents go, one document of each group of near copies stays, passages
that an earlier document has are cut, documents with benchmark passages go, and
the rest is packed into sequences. Each stage is written as Parquet in the
cluster's shared folder and read again, so a lost executor costs one stage at
most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.decontamination import mark_benchmark_passages
from tidemark.llm.packing import pack_documents
from tidemark.llm.similarity_join import similar_documents
from tidemark.llm.substring_index import remove_earlier_passages
from tidemark.llm.toxicity import score_labelled_corpus
from tidemark.session import new_run_root


def _filtered(docs: DataFrame, column: str, judge: Callable[[DataFrame], DataFrame], condition: str) -> DataFrame:
    """Documents whose ``column``, which ``judge`` adds, meets the condition; their own column of that name comes back."""
    aside = f"{column} of the input"
    judged = judge(docs.withColumnRenamed(column, aside)).where(condition)
    return judged.drop(column).withColumnRenamed(aside, column).select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier chain doesn't find toxic."""
    return _filtered(docs, "toxicity", lambda d: score_labelled_corpus(d, sf_dir), "toxicity.toxic < 0.5")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the least id of each group of similar ones; documents without words or id stay.

    Rows with equal ids go together. Of those that stay, rows with equal ids and texts count as one document.
    """
    place = new_run_root(spark, "copies")
    ids = similar_documents(docs).where("doc_id is not null").groupBy("doc_id").agg(F.min("class_id").alias("first"), F.count("*").alias("rows"))
    ids.where("first < doc_id or rows > 1").write.parquet(place)
    found = spark.read.parquet(place)
    single = docs.join(found.select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    repeated = docs.join(found.where("first = doc_id").select("doc_id"), "doc_id", "left_semi").select(docs.columns)
    return single.unionAll(repeated.dropDuplicates(["doc_id", "text"]))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones have; what had nothing else goes. A column ``n_chars`` follows the text."""
    cut = _filtered(docs, "repeats", remove_earlier_passages, "repeats.n_removed = 0 or repeats.n_removed < repeats.n_words")
    if "n_chars" not in docs.columns:
        return cut
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which no benchmark passage stands."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _filtered(docs, "contamination", lambda d: mark_benchmark_passages(d, benchmark), "size(contamination.hits) = 0")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of the remaining texts."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a table folder and returns the sequences."""
    docs, place = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_run_root(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{place}/{number}")
        docs = spark.read.parquet(f"{place}/{number}")
    return docs
