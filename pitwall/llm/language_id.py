"""Language identification from text, markup and address.

The evidence is combined by Bayes' rule: the likelihood of the text's byte
trigrams in each language, the language that the markup or metadata declares,
and a prior for the host.  A host's prior is smoothed towards that of its
address suffix, which is smoothed towards the whole corpus; all counts come
from grouped aggregates over every row.  One more class, ``und``, stands for
text in no known language: there, every trigram is equally likely.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.byte_features import text_bytes
from pitwall.llm.storage import stored
from pitwall.llm.word_table import text_slices

UNKNOWN = "und"
#: Labelled rows of each language that the text model learns from.
SAMPLE_ROWS = 500
#: Rows that a parent's shares count for in a smoothed prior.
SMOOTHING = 10.0
#: Least probability of a language before any evidence.
FLOOR = 1e-4
PART_BYTES = 1 << 18
_BUCKETS = 1 << 16
#: Bytes as the model sees them: no capitals, and a space for digits and signs.
_FOLD = np.frombuffer(bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256)), np.uint8)
EVIDENCE = ("declared", "host", "suffix")


def _trigrams(data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The bucket of the trigram that starts at each byte.

    The last two bytes of a text start none and have the bucket after all.
    """
    wide = np.append(_FOLD[data], [0, 0]).astype(np.uint32)
    codes = wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]
    buckets = ((codes * np.uint32(2654435761)) >> np.uint32(16)).astype(np.int32)
    ends = np.cumsum(sizes)
    for back in (1, 2):
        buckets[(ends - back)[sizes >= back]] = _BUCKETS
    return buckets


def _sample(labelled: DataFrame, rows: int) -> DataFrame:
    """Up to ``rows`` rows of every language, fixed by a hash of the row.

    Rows with a small hash are kept first, about twice as many as needed and
    at least one, so that few texts are sorted.
    """
    known = labelled.where("lang is not null and octet_length(text) > 2").select("lang", "text", F.xxhash64("doc_id", "text").alias("hash"))
    share = F.least(F.lit(1.0), 2.0 * rows / F.count("*"))
    most = known.groupBy("lang").agg(F.min("hash").alias("least"), share.alias("share"))
    few = known.join(F.broadcast(most), "lang").where("hash = least or hash / pow(2D, 64) + 0.5 <= share")
    place = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    return few.select("lang", "text", place.alias("place")).where(F.col("place") <= rows)


def learn_trigrams(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> dict[str, np.ndarray]:
    """Log-probabilities of trigrams for every language that labels a text.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``.  Each language is
    learned from at most ``sample_rows`` rows, however rare it is.  Without
    any labelled text, ``und`` is the only class.
    """
    sample = _sample(labelled, sample_rows)
    counts: dict[str, np.ndarray] = {}
    for row in sample.select("lang", "text").toLocalIterator():
        data = np.frombuffer(row.text.encode(), np.uint8)
        found = np.bincount(_trigrams(data, np.array([len(data)])), minlength=_BUCKETS + 1)
        counts[row.lang] = counts.get(row.lang, 0) + found
    model = {}
    for language in sorted(counts):
        smoothed = counts[language][:_BUCKETS] + 0.5
        model[language] = np.append(np.log(smoothed / smoothed.sum()), 0).astype(np.float32)
    model[UNKNOWN] = np.append(np.full(_BUCKETS, -np.log(_BUCKETS)), 0).astype(np.float32)
    return model


def text_evidence(rows: DataFrame, model: dict[str, np.ndarray]) -> DataFrame:
    """Adds ``likelihood`` to rows of ``id``, ``text`` and evidence, and drops the text.

    It has a log-likelihood per language of the model.  Each byte is in three
    trigrams, so a trigram counts for a third.
    """
    kept = [c for c in rows.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in text_slices(b, "text", PART_BYTES)):
            data, sizes = text_bytes(part.column("text"))
            scores = np.zeros((part.num_rows, len(model)))
            full = np.flatnonzero(sizes)
            if len(full):
                buckets, starts = _trigrams(data, sizes), (np.cumsum(sizes) - sizes)[full]
                for k, table in enumerate(model.values()):
                    scores[full, k] = np.add.reduceat(table[buckets], starts, dtype=np.float64) / 3
            columns = [part.column(c) for c in kept] + [pa.array(list(scores), pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "likelihood"])

    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.select(*kept).schema)
    return rows.mapInArrow(run, f"{types}, likelihood array<double>")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where the value is computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _total(values: Column, start: float = 0.0) -> Column:
    return F.aggregate(values, F.lit(start), lambda a, b: a + b)


def _shares(scores: Column) -> Column:
    """Log-scores as probabilities."""

    def powers(s: Column) -> Column:
        return _once(F.array_max(s), lambda most: F.transform(s, lambda x: F.exp(x - most)))

    return _once(_once(scores, powers), lambda p: _once(_total(p), lambda total: F.transform(p, lambda x: x / total)))


def _smoothed(counts: Column, parent: Column) -> Column:
    """Shares of counts, with the parent's shares as ``SMOOTHING`` more rows."""
    pairs = F.arrays_zip(counts.alias("n"), parent.alias("p"))
    return _once(_total(counts, SMOOTHING), lambda total: F.transform(pairs, lambda x: (x["n"] + x["p"] * SMOOTHING) / total))


def identify(rows: DataFrame, model: dict[str, np.ndarray]) -> DataFrame:
    """The most probable language of every row.

    ``rows`` has ``id``, ``text`` and the evidence ``declared`` (a language
    code), ``host`` and ``suffix`` (the end of its address), any of which may
    be null and then says nothing.  Returns a row per row: ``id``,
    ``language``, ``probability`` and ``accepted``, which is false for
    ``und``.  A null or empty text is judged by the other evidence alone.
    Equal probabilities go to the first language by name.
    """
    languages = list(model)
    n = len(languages)
    evidence = stored(text_evidence(rows.select("id", "text", *EVIDENCE), model), "text-evidence")
    read = evidence.where(F.array_min("likelihood") < 0).withColumn("shares", _shares(F.col("likelihood")))
    sums = F.array(*(F.sum(F.get("shares", F.lit(k))) for k in range(n)))

    def counts(*keys: str) -> DataFrame:
        known = read.where(F.col(keys[0]).isNotNull())
        return known.groupBy(*keys).agg(sums.alias(f"{keys[0]}_counts"))

    total = np.array(read.agg(sums).first()[0], dtype=float)  # null without any text
    total = np.maximum(np.nan_to_num(total) + 1 / n, 0)
    corpus = np.maximum(total / total.sum(), FLOOR)
    whole = F.array(*(F.lit(float(p)) for p in corpus / corpus.sum()))

    def prior(name: str, parent: Column) -> Column:
        return F.when(F.col(f"{name}_counts").isNull(), parent).otherwise(_smoothed(F.col(f"{name}_counts"), parent))

    judged = evidence
    for name in EVIDENCE:
        judged = judged.join(counts(name), name, "left")
    judged = judged.withColumn("by_suffix", prior("suffix", whole)).withColumn("by_host", prior("host", F.col("by_suffix")))
    judged = judged.withColumn("by_declared", prior("declared", whole)).withColumn("whole", whole)
    parts = F.arrays_zip("likelihood", "by_host", "by_declared", "whole")
    scores = F.transform(parts, lambda x: x["likelihood"] + F.ln(x["by_host"]) + F.ln(x["by_declared"]) - F.ln(x["whole"]))
    best = judged.select("id", _shares(scores).alias("shares")).select("id", "shares", F.array_max("shares").alias("probability"))
    names = F.array(*map(F.lit, languages))
    found = best.withColumn("language", F.element_at(names, F.array_position("shares", F.col("probability")).cast("int")))
    return found.select("id", "language", "probability", (F.col("language") != UNKNOWN).alias("accepted"))


def document_evidence(docs: DataFrame) -> DataFrame:
    """Documents as rows to identify: metadata declares the language, the source is the host."""
    return docs.select(
        F.col("doc_id").cast("bigint").alias("id"),
        "text",
        F.lower("lang").alias("declared"),
        F.col("source").alias("host"),
        F.regexp_extract("source", r"\.([A-Za-z]+)$", 1).alias("suffix"),
    ).withColumn("suffix", F.expr("nullif(suffix, '')"))


def page_evidence(pages: DataFrame) -> DataFrame:
    """Web pages as rows to identify: visible text, declared language, host and its suffix."""
    visible = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<!--.*?-->|<[^>]*>", " ")
    declared = F.regexp_extract("html", r"""(?i)<html[^>]*\blang\s*=\s*["']?([A-Za-z]+)""", 1)
    host = F.lower(F.regexp_extract("url", r"^\w+://(?:[^/@?#]*@)?([^/:?#]+)", 1))
    return pages.select(
        F.col("page_id").cast("bigint").alias("id"),
        visible.alias("text"),
        F.nullif(F.lower(declared), F.lit("")).alias("declared"),
        F.nullif(host, F.lit("")).alias("host"),
        F.nullif(F.regexp_extract(host, r"\.([a-z]+)$", 1), F.lit("")).alias("suffix"),
    )
