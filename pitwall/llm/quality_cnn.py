"""Text quality by a small convolutional network over bytes.

Learned filters of ``WIDTH`` bytes slide over the whole text.  The strongest
response of each filter is taken in every chunk; chunks overlap by half.  The
chunks' responses are averaged, and a logistic layer turns them into the
probability of good quality.  Training and scoring are plain numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.byte_features import text_bytes
from pitwall.llm.word_table import text_slices

FILTERS = 8
WIDTH = 4
#: Bytes of half a chunk.
HALF = 128
#: Labelled documents that the network learns from.
SAMPLE_ROWS = 3000
STEPS = 450
BATCH = 32
RATE = 0.02
THRESHOLD = 0.7
PART_BYTES = 1 << 18


class Network:
    """``filters`` (width, 256, filters), ``weights`` (filters) and ``bias``."""

    def __init__(self, seed: int = 0) -> None:
        random = np.random.default_rng(seed)
        self.filters = random.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32)
        self.weights = random.normal(0, 0.3, FILTERS)
        self.bias = np.zeros(1)

    def responses(self, padded: np.ndarray) -> np.ndarray:
        """Filter responses at each byte but the last ``WIDTH - 1``.

        A table of all byte pairs halves the lookups.
        """
        size = len(padded) - WIDTH + 1
        pairs = padded[:-1].astype(np.int32) << 8 | padded[1:]
        out = np.zeros((size, FILTERS), np.float32)
        for k in range(0, WIDTH, 2):
            table = (self.filters[k][:, None] + self.filters[k + 1][None]).reshape(1 << 16, FILTERS)
            out += table[pairs[k : k + size]]
        return out

    def features(self, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, dict]:
        """Average chunk responses of each text, and what training needs to know."""
        # At least WIDTH - 1 zero bytes follow each text.
        halves = -(-(sizes + WIDTH - 1) // HALF)
        first = np.cumsum(halves) - halves
        padded = np.zeros(halves.sum() * HALF + WIDTH - 1, np.uint8)
        shift = np.repeat(first * HALF - (np.cumsum(sizes) - sizes), sizes)
        padded[np.arange(len(data)) + shift] = data
        grid = self.responses(padded).reshape(-1, HALF, FILTERS)
        # The filters that start in the last of them would see the next text.
        grid[first + halves - 1, 1 - WIDTH :] = -np.inf
        strongest = grid.max(axis=1)
        # A chunk is two neighbouring halves of one text; a short text is one half.
        left = np.delete(np.arange(len(strongest)), (first + halves - 1)[halves > 1])
        right = left + np.repeat(halves > 1, np.maximum(halves - 1, 1))
        chunks = np.maximum(strongest[left], strongest[right])
        per_text = np.maximum(halves - 1, 1)
        starts = np.cumsum(per_text) - per_text
        averages = np.add.reduceat(np.maximum(chunks, 0), starts) / per_text[:, None]
        return averages, {"padded": padded, "grid": grid, "strongest": strongest, "chunks": chunks, "left": left, "right": right, "per_text": per_text}

    def scores(self, data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        averages, _ = self.features(data, sizes)
        return 1 / (1 + np.exp(-np.clip(averages @ self.weights + self.bias, -30, 30)))

    def gradients(self, texts: list[bytes], labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the log-loss for filters, weights and bias."""
        data, sizes = np.frombuffer(b"".join(texts), np.uint8), np.array(list(map(len, texts)))
        averages, seen = self.features(data, sizes)
        error = (1 / (1 + np.exp(-np.clip(averages @ self.weights + self.bias, -30, 30))) - labels) / len(labels)
        per_chunk = np.repeat(error / seen["per_text"], seen["per_text"])[:, None] * self.weights * (seen["chunks"] > 0)
        # Only the byte run with the strongest response of a chunk is moved.
        half = np.where(seen["strongest"][seen["left"]] >= seen["chunks"], seen["left"][:, None], seen["right"][:, None])
        index = np.arange(FILTERS)
        place = half * HALF + seen["grid"].argmax(axis=1)[half, index]
        filters = np.zeros_like(self.filters)
        for k in range(WIDTH):
            np.add.at(filters[k], (seen["padded"][place + k], index), per_chunk)
        return [filters, averages.T @ error, error.sum(keepdims=True)]


def train(texts: list[bytes], labels: list[int], steps: int = STEPS, seed: int = 0) -> Network:
    """Fit a network with Adam; the same input gives the same network.

    Without any text, the network keeps its initial values.
    """
    network, random = Network(seed), np.random.default_rng(seed)
    parameters = [network.filters, network.weights, network.bias]
    moments = [(np.zeros(p.shape), np.zeros(p.shape)) for p in parameters]
    truth = np.array(labels, float)
    rounds = -(-steps * BATCH // max(1, len(texts)))
    order = np.concatenate([random.permutation(len(texts)) for _ in range(rounds)])
    for step in range(1, steps + 1 if texts else 1):
        batch = order[(step - 1) * BATCH : step * BATCH]
        rate = RATE * (1 - step / (steps + 1))
        for p, (m, v), g in zip(parameters, moments, network.gradients([texts[i] for i in batch], truth[batch]), strict=True):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)).astype(p.dtype)
    return network


def train_on(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Network:
    """Learn from at most ``sample_rows`` labelled documents, chosen by a hash of ``doc_id``.

    ``labels`` has ``doc_id`` and ``quality`` (1: good); rows with nulls are skipped.
    """
    chosen = labels.select("doc_id", "quality").where("doc_id is not null and quality is not null")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text", "quality").collect()
    return train([(r.text or "").encode() for r in rows], [int(r.quality) for r in rows])


def score(docs: DataFrame, network: Network, threshold: float = THRESHOLD) -> DataFrame:
    """Quality of every whole text.

    Returns a row per row of ``docs``: ``doc_id``, ``score`` (the probability
    of good quality) and ``predicted`` (1 from ``threshold`` on).  A null
    text counts as empty, which is scored like any other; null ids and
    repeated rows pass through.  Other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in text_slices(b, "text", PART_BYTES)):
            scores = network.scores(*text_bytes(part.column("text")))
            predicted = pa.array((scores >= threshold).astype(np.int32))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores), predicted], ["doc_id", "score", "predicted"])

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(run, "doc_id bigint, score double, predicted int")
