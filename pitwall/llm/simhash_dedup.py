"""Near duplicates by SimHash fingerprints within a Hamming distance.

Two 64-bit fingerprints that differ in few bits differ in even fewer in one
of their halves.  Each half is looked up with all values in a small Hamming
ball around it (multi-index hashing); the matches are the only pairs whose
complete distance is computed.  Equal fingerprints are looked up once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.components import connected_components
from pitwall.llm.storage import stored

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
HALF = 32


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit integer.

    Words are split at ASCII white space after lower-casing A-Z.  A bit is
    set if more than half of the shingles' XXH64 values have it.  A text with
    fewer words is one shingle; one without words has fingerprint zero.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(min(shingle_words, len(words)))), strict=False)
    hashes = np.fromiter((xxh64_intdigest(b" ".join(r), SEED) for r in runs), "<u8")
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        part = hashes[k : k + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (bigint) of every whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle_words) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(run, "doc_id bigint, fingerprint bigint")


def _ball(value: Column, radius: int, table: int) -> Column:
    """Keys of one half's table: every value within ``radius`` bits."""
    masks = [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(HALF), r)]
    return F.transform(F.array(*(F.lit((table << HALF) | m).cast("bigint") for m in masks)), lambda m: m.bitwiseXOR(value))


def close_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """All pairs ``a < b`` of distinct fingerprints within ``max_bits`` bits.

    If the high halves differ in more than ``max_bits // 2`` bits, the low
    halves differ in fewer than the rest.  Both sides of the join enumerate
    half of the radius each, so that they meet in the middle.  A side has
    dozens of keys per fingerprint, which the optimizer's estimate leaves
    out: it is merged, as a broadcast would fill the driver's memory.
    """
    high = F.shiftrightunsigned("fingerprint", HALF)
    low = F.col("fingerprint").bitwiseAND(F.lit((1 << HALF) - 1))
    radius = max_bits // 2
    rest = max_bits - radius - 1

    def keyed(name: str, in_high: int, in_low: int) -> DataFrame:
        tables = [_ball(high, in_high, 0)] + ([_ball(low, in_low, 1)] if rest >= 0 else [])
        return prints.select(F.col("fingerprint").alias(name), F.explode(F.concat(*tables)).alias("key"))

    left = keyed("a", (radius + 1) // 2, (rest + 1) // 2)
    right = keyed("b", radius // 2, max(rest, 0) // 2)
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    return left.join(right.hint("merge"), (left.key == right.key) & near).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The group of near duplicates of every document.

    Returns a row per row of ``docs``: ``doc_id``, ``fingerprint`` (16
    hexadecimal digits) and ``component_id``, the smallest ``doc_id`` that
    links of at most ``max_bits`` bits reach.  Null and empty texts have
    fingerprint zero and link like any other.  A null id has the component of
    its fingerprint, which is null only if no other id is in it.  Repeated
    rows share their component.  Other columns are not read.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(close_pairs(distinct, max_bits))
    linked = distinct.join(roots, distinct.fingerprint == roots.node).select("fingerprint", "root", "first_id")
    joined = linked.join(linked.groupBy("root").agg(F.min("first_id").alias("component_id")), "root")
    components = distinct.join(joined.select("fingerprint", "component_id"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id")
    )
    # Merged, as a broadcast would send a row of every document through the driver.
    return prints.hint("merge").join(components, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
