"""Benchmark passages inside training documents.

Windows as long as a benchmark item are compared with it by the exact
similarity of their five-word shingles, weighted by how often each occurs.

A window can only reach the least similarity if it shares nearly all of the
item's shingles.  So some shingle among any few in a row must be the item's,
and testing every few words of a document finds every item that it can
contain.  Around such a shingle, every window with enough of the item's
shingles is compared, so neither moved nor changed words hide a copy.  The
distance of the SimHash fingerprints is reported, but decides nothing: a copy
that is just similar enough can differ in any number of bits.  Everything
runs as DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.storage import stored

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
MAX_STEP = 8
#: Benchmark shingles that are sent to every executor; more are shuffled.
BROADCAST_ROWS = 500_000


def _words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _hash_at(words: Column, i: Column) -> Column:
    return F.xxhash64(*(F.get(words, i + k) for k in range(SHINGLE_WORDS)))


def _starts(n_words: Column, step: int = 1) -> Column:
    """First words of the shingles of a text with at least ``SHINGLE_WORDS`` words."""
    return F.sequence(F.lit(0), n_words - SHINGLE_WORDS, F.lit(step))


def _simhash(hashes: Column) -> Column:
    def bit(b: Column) -> Column:
        ones = F.size(F.filter(hashes, lambda h: F.getbit(h, b) == 1))
        return F.when(2 * ones > F.size(hashes), F.call_function("shiftleft", F.lit(1).cast("bigint"), b)).otherwise(F.lit(0).cast("bigint"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("bigint"), lambda bits, b: bits.bitwiseOR(bit(b)))


def _hashes(words: Column) -> Column:
    return F.transform(_starts(F.size(words)), lambda i: _hash_at(words, i))


def _shingles(words: Column) -> Column:
    return F.transform(_starts(F.size(words)), lambda i: F.array_join(F.slice(words, i + 1, SHINGLE_WORDS), " "))


def _similarity(a: Column, b: Column) -> Column:
    """Weighted Jaccard similarity of two lists of shingles."""

    def count(shingles: Column, s: Column) -> Column:
        return F.size(F.filter(shingles, lambda x: x == s))

    common = F.array_intersect(a, b)
    repeated = F.aggregate(common, F.lit(0), lambda n, s: n + F.least(count(a, s), count(b, s)))
    shared = F.when(F.size(F.array_distinct(b)) == F.size(b), F.size(common)).otherwise(repeated)
    return shared / (F.size(a) + F.size(b) - shared)


def _step(items: DataFrame) -> int:
    """The widest step that meets a shared shingle in every window that can match.

    Of n shingles, a similar window lacks at most the share (1 - s) / (1 + s),
    and among any n in a row at least n // step are tested.  A document that is
    shorter than the item is one window, of at least the share s of its size.
    """
    lacking = (1 - MIN_SIMILARITY) / (1 + MIN_SIMILARITY)
    whole = [r[0] for r in items.select("n").distinct().collect()]
    sizes = {n for size in whole for n in range(math.ceil(size * MIN_SIMILARITY - 1e-9), size + 1)}
    return max((k for k in range(1, MAX_STEP + 1) if all(n // k > int(n * lacking + 1e-9) for n in sizes)), default=1)


def contaminated_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that contain a benchmark item or a near copy of it.

    Returns one row per document and item found: ``doc_id``, ``item_id``,
    ``start_word`` of the most similar window, its ``similarity`` (at least
    0.8) and ``differing_bits``.  Case and punctuation do not count.  Items
    of fewer than five words, null texts and null ids are never reported;
    repeated rows are reported once.  Other columns are not read.
    """
    items = benchmark.select("item_id", _words(F.col("text")).alias("passage"))
    items = items.where("item_id is not null").where(F.size("passage") >= SHINGLE_WORDS).distinct()
    items = items.withColumn("item_hashes", _hashes(F.col("passage"))).withColumn("item_shingles", _shingles(F.col("passage")))
    items = items.select("item_id", F.size("item_hashes").alias("n"), "item_hashes", "item_shingles")
    items = stored(items, "benchmark-items")
    step = _step(items)
    item_shingles = items.select("item_id", "n", F.explode("item_hashes").alias("hash")).distinct()
    if (items.agg(F.sum("n")).first()[0] or 0) <= BROADCAST_ROWS:
        items, item_shingles = F.broadcast(items), F.broadcast(item_shingles)

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").where("doc_id is not null")
    split = texts.select("doc_id", _words(F.col("text")).alias("words")).where(F.size("words") >= SHINGLE_WORDS)
    tested = split.select(
        "doc_id",
        F.explode(
            F.transform(_starts(F.size("words"), step), lambda i: F.struct(i.alias("at"), _hash_at(F.col("words"), i).alias("hash")))
        ).alias("s"),
    ).select("doc_id", "s.at", "s.hash")
    # The n windows of n shingles that hold a shingle start in one or two parts of n words.
    parts = F.array_distinct(F.array(F.expr("greatest(0, at - n + 1) div n"), F.expr("at div n")))
    places = tested.join(item_shingles, "hash").select("doc_id", "item_id", "n", F.explode(parts).alias("part"))
    places = places.groupBy("doc_id").agg(F.collect_set(F.struct("item_id", "n", (F.col("part") * F.col("n")).alias("first"))).alias("places"))

    # ``size`` is that of a window: the item's, or the whole document's if that is shorter.
    found = split.join(stored(places, "window-places"), "doc_id").select(
        "doc_id", "words", (F.size("words") - SHINGLE_WORDS + 1).alias("n_shingles"), F.explode("places").alias("p")
    )
    found = found.select(
        "doc_id",
        "p.*",
        F.least("p.n", "n_shingles").alias("size"),
        F.least(F.col("p.n") - 1, F.col("n_shingles") - F.least("p.n", "n_shingles") - F.col("p.first")).alias("last"),
        F.slice("words", F.col("p.first") + 1, 2 * F.col("p.n") + SHINGLE_WORDS - 2).alias("passage"),
    ).where("last >= 0")
    shared = F.filter(_starts(F.size("passage")), lambda i: F.array_contains("item_hashes", _hash_at(F.col("passage"), i)))
    least = F.ceil((F.col("n") + F.col("size")) * MIN_SIMILARITY / (1 + MIN_SIMILARITY) - 1e-9)
    near = found.repartition("doc_id", "item_id", "first").join(items, ["item_id", "n"])
    near = near.withColumn("shared", shared).withColumn("least", least).where(F.size("shared") >= F.col("least"))
    near = near.withColumn("hashes", _hashes(F.col("passage"))).withColumn("shingles", _shingles(F.col("passage")))
    near = stored(near.drop("passage"), "windows")

    def enough(start: Column) -> Column:
        return F.size(F.filter("shared", lambda i: (i >= start) & (i < start + F.col("size")))) >= F.col("least")

    def compared(start: Column) -> Column:
        return F.struct(
            _similarity(F.slice("shingles", start + 1, F.col("size")), F.col("item_shingles")).alias("similarity"),
            (-F.col("first") - start).alias("before"),
            F.slice("hashes", start + 1, F.col("size")).alias("hashes"),
            F.col("item_hashes").alias("item_hashes"),
        )

    windows = F.transform(F.filter(F.sequence(F.lit(0), F.col("last")), enough), compared)
    best = near.groupBy("doc_id", "item_id").agg(F.max(F.array_max(windows)).alias("best")).where(F.col("best.similarity") >= MIN_SIMILARITY)
    bits = F.bit_count(_simhash(F.col("best.hashes")).bitwiseXOR(_simhash(F.col("best.item_hashes"))))
    return best.select("doc_id", "item_id", (-F.col("best.before")).alias("start_word"), "best.similarity", bits.alias("differing_bits"))
