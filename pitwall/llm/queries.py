"""Corpus jobs over a folder of tables: ``(spark, root) -> DataFrame``.

Each job applies one operator of this package to a whole table.  Tokenizer
files are looked up in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import (
    chat_format,
    conversation_repair,
    decontamination,
    exact_dedup,
    language_id,
    quality_cnn,
    repetition,
    sentencepiece_codec,
    simhash_dedup,
    token_alignment,
    token_counts,
    token_files,
    warc,
)
from pitwall.llm.storage import stored
from pitwall.session import fresh_dir

TOKEN_LIMIT = 1024
DOCUMENT_END_ID = 1


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _crc32(text: str) -> str:
    return f"crc32(cast({text} as binary))"


def sentencepiece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to."""
    coded = sentencepiece_codec.encode(_table(spark, root, "documents"), tokenizer_path("piece_bpe_32k.model"), decoded=True)
    return coded.select(
        "doc_id",
        F.expr("cast(octet_length(token_ids) div 4 as bigint)").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded_text", "UTF-8"), 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, by a network that never sees a quarter of the labels."""
    docs = _table(spark, root, "documents")
    held_out = F.expr(f"coalesce({_crc32('cast(doc_id as string)')} % 4 = 2, false)")
    network = quality_cnn.train_on(docs, _table(spark, root, "labels").where(~held_out))
    return quality_cnn.score(docs, network).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Writes every document's token ids to binary files and describes what they hold."""
    path = fresh_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, root, "documents"), tokenizer_path("word_bpe_49k.json"), DOCUMENT_END_ID, path)
    return token_files.read_token_files(spark, path).select(
        "doc_id",
        "start",
        F.expr("cast(octet_length(token_ids) div 4 as bigint)").alias("n_tokens"),
        F.expr(_crc32("token_ids")).alias("ids_crc32"),
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations for training and sums up what the result holds."""
    tokenizer_file = tokenizer_path("byte_bpe_50k.json")
    return chat_format.conversation_digests(chat_format.format_conversations(turns, tokenizer_file), tokenizer_file)


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document and every web page.

    Documents have a ``doc_id`` and pages a ``page_id``.  The text model
    learns from a sample of the documents in each language.
    """
    docs = _table(spark, root, "documents")
    model = language_id.learn_trigrams(docs)
    none = F.lit(None).cast("bigint")
    found = ["language", "probability", "accepted"]
    of_docs = language_id.identify(language_id.document_evidence(docs), model)
    of_pages = language_id.identify(language_id.page_evidence(_table(spark, root, "pages")), model)
    return of_docs.select(F.col("id").alias("doc_id"), none.alias("page_id"), *found).union(
        of_pages.select(none, "id", *found)
    )


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Size of every document in bytes and tokens."""
    return token_counts.count_tokens(_table(spark, root, "documents"), tokenizer_path("byte_bpe_50k.json"), TOKEN_LIMIT)


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that are equal apart from white space."""
    return exact_dedup.exact_duplicates(_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain benchmark items."""
    return decontamination.contaminated_passages(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with nearly equal SimHash fingerprints."""
    return simhash_dedup.near_duplicates(_table(spark, root, "documents"))


def warc_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Writes every page to WARC archives and reads the records back."""
    records = _table(spark, root, "pages").select(
        F.col("page_id").cast("bigint").alias("id"),
        F.col("url").alias("uri"),
        F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"),
    )
    files = warc.write_warc(warc.with_revisits(records), fresh_dir(spark, "warc"))

    def page(urn: str):
        return F.regexp_extract(urn, r"(-?\d+)>$", 1).try_cast("bigint")

    return warc.read_warc(spark, files).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document.

    The groups themselves are long, so the stored blocks keep their digest.
    """
    files = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")

    def digest(document: Column) -> Column:
        return document.withField("groups", F.when(document.n_groups > 0, F.sha2(document.groups, 256)).otherwise(""))

    blocks = token_alignment.align(_table(spark, root, "documents"), *files)
    blocks = stored(blocks.withColumn("documents", F.transform("documents", digest)), "aligned")
    counts = stored(token_alignment.pair_counts(blocks), "aligned-pairs")
    return token_alignment.document_links(blocks, counts).withColumnRenamed("groups", "groups_sha256")


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Length, symbols and repetition of every document, and whether it passes the rules."""
    return repetition.quality_rules(_table(spark, root, "documents"))


def repaired_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest repair and repaired text of every conversation.

    ``conversations`` has every ``conv_id``; one without turns has no faults
    and an empty text.
    """
    ordered = conversation_repair.ordered_turns(turns)
    audits = stored(conversation_repair.audits(ordered), "conversation-audits")
    hashes = conversation_repair.conversation_hashes(conversation_repair.repaired_turns(ordered, audits))
    every = conversations.select(F.col("conv_id").cast("bigint").alias("id")).distinct()
    found = every.join(audits, F.col("id").eqNullSafe(audits.conv_id), "left").drop("conv_id")
    numbers = [F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return found.join(hashes, F.col("id").eqNullSafe(hashes.conv_id), "left").select(
        F.col("id").alias("conv_id"),
        *numbers,
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
