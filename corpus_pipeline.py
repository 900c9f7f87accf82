"""Cleaning and encoding a training corpus, stage by stage.

Every stage is a function of ``(spark, docs, root)``: it works on what its
predecessor kept.  All but the last return the columns of the documents.

A stage rejects documents by ``doc_id``.  Rows that share an id are one
document: they stay or go together, and a row is never dropped for repeating
another of the same id.  A row without an id cannot be rejected and stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import decontamination, exact_dedup, language_id, sentencepiece_codec, simhash_dedup
from pitwall.llm.queries import tokenizer_path
from pitwall.llm.storage import stored


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents whose ``doc_id`` is not rejected.

    The ids are written first: where they are few, the optimizer then sends
    them to the texts instead of shuffling the texts.
    """
    return docs.join(stored(rejected.select("doc_id"), "rejected"), "doc_id", "left_anti")


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in a known language; all of them if no text is labelled, as then no language is known."""
    model = language_id.learn_trigrams(docs)
    if set(model) == {language_id.UNKNOWN}:
        return docs
    found = language_id.identify(language_id.document_evidence(docs), model)
    return _without(docs, found.where("not accepted").select(F.col("id").alias("doc_id")))


def without_exact_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of equal texts."""
    groups = exact_dedup.exact_duplicates(docs)
    return _without(docs, groups.where("not kept"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    groups = simhash_dedup.near_duplicates(docs)
    return _without(docs, groups.where("doc_id != component_id"))


def without_benchmark_items(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    leaks = decontamination.contaminated_passages(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    return _without(docs, leaks)


def token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """SentencePiece ids of every document, with the text they decode to."""
    return sentencepiece_codec.encode(docs, tokenizer_path("piece_bpe_32k.model"), decoded=True)


STAGES = [
    ("language", known_language),
    ("exact duplicates", without_exact_duplicates),
    ("near duplicates", without_near_duplicates),
    ("benchmark items", without_benchmark_items),
    ("token ids", token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
