"""Exact duplicates: texts that are equal apart from white space.

Groups are formed in three steps, each of which compares whole texts: equal
texts of one input partition are combined before any shuffle, partitions'
winners meet in salted digest groups, and the salts' winners are combined
last.  A text that fills a third of the corpus thus sends one row per
partition, spread over the salts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
SALTS = 16
_NO_ID = (1 << 63) - 1
_STEP = f"cast({1 << 64} as decimal(20,0))"


def without_white_space(text: Column) -> Column:
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), WHITE_SPACE, F.coalesce(text, F.lit("")))


def exact_duplicates(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """The group of every document, and whether the document stays.

    Of equal texts, the one with the most code points before normalisation
    stays, then the one with the smallest ``doc_id``.  Returns a row per row
    of ``docs``: ``doc_id``, ``keep_id`` (the document that stays),
    ``group_size``, ``kept`` and ``text_sha256`` of the normalised text.  A
    null text counts as empty.  A null id loses every tie, and stays only
    where no other document has its text.  Rows that repeat an id and its
    text are counted and kept alike.  Other columns are not read.
    """
    rows = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.length(F.coalesce("text", F.lit(""))).alias("points"),
        without_white_space(F.col("text")).alias("content"),
    ).withColumn("text_sha256", F.sha2("content", 256))
    # One number orders by points, then by smaller id: a fixed-width value
    # lets the aggregates combine rows in place, without sorting texts.
    best = F.expr(f"cast(points as decimal(12,0)) * {_STEP} - cast(coalesce(doc_id, {_NO_ID}) as decimal(20,0))")
    local = rows.select("text_sha256", "content", best.alias("best"), F.pmod(F.spark_partition_id(), F.lit(salts)).alias("salt"))
    salted = local.groupBy("text_sha256", "salt", "content").agg(F.max("best").alias("best"), F.count("*").alias("n"))
    groups = salted.groupBy("text_sha256", "content").agg(F.max("best").alias("best"), F.sum("n").alias("n"))
    winner = f"cast((best + {1 << 63}) div {_STEP} as decimal(12,0)) * {_STEP} - best"
    repeated = groups.where("n > 1").select(
        "text_sha256", F.expr(f"nullif(cast({winner} as bigint), {_NO_ID})").alias("keep_id"), F.col("n").alias("group_size")
    )
    return (
        rows.select("doc_id", "text_sha256")
        .join(repeated, "text_sha256", "left")
        .select(
            "doc_id",
            F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
            F.coalesce("group_size", F.lit(1).cast("bigint")).alias("group_size"),
            F.expr("group_size is null or doc_id <=> keep_id").alias("kept"),
            "text_sha256",
        )
    )
