"""Which tokens of two tokenizers cover the same bytes.

Both tokenizers cut a text, with a space before it, into pieces that lie end
to end.  Tokens of both sides are sorted by where they start; a group ends
where the next start reaches the largest end so far, and tokens that overlap
within a group are linked.  No token of either vocabulary crosses a single
space between two visible characters, so each distinct word of a block of
documents is aligned once.

Counting how often the corpus links two ids needs every document.  A block
therefore keeps its distinct id pairs, and its links as packed positions in
that list: pairs are counted and sent back once per block, not per link.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.token_counts import library_tokenizer
from pitwall.llm.word_table import WordIds, sum_by_text, text_slices

#: Bytes of text in a block; a longer text is a block of its own.
BLOCK_BYTES = 2 << 20
#: Words whose ids a task keeps for its next blocks.
KNOWN_WORDS = 200_000
_WHITE = r"[\s\x0b\x1c-\x1f\x{85}\pZ]"
_FIELDS = {"doc_id": pa.int64(), "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "n_links": pa.int64(), "groups": pa.string()}
BLOCKS = (
    "block bigint, documents array<struct<doc_id: bigint, n_a: bigint, n_b: bigint, n_groups: bigint, n_links: bigint, groups: string>>, "
    "pairs array<struct<a: int, b: int, links: bigint>>, links binary"
)


def coalesce(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Group number of every interval: groups neither touch inside nor overlap."""
    order = np.lexsort((ends, starts))
    reached = np.maximum.accumulate(ends[order])
    new = np.append(False, starts[order][1:] >= reached[:-1])
    groups = np.empty(len(starts), np.int64)
    groups[order] = np.cumsum(new)
    return groups


def overlaps(a_starts: np.ndarray, a_ends: np.ndarray, b_starts: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all overlapping intervals of two sequences that each lie end to end."""
    first = np.searchsorted(b_ends, a_starts, side="right")
    size = np.searchsorted(b_starts, a_ends, side="left") - first
    a = np.repeat(np.arange(len(a_starts)), size)
    return a, np.arange(len(a)) + np.repeat(first - (np.cumsum(size) - size), size)


def expand(sizes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Places of all values of the given rows, where row ``r`` has ``sizes[r]`` values."""
    starts, wanted = np.cumsum(sizes) - sizes, sizes[rows]
    return np.arange(wanted.sum()) + np.repeat(starts[rows] - (np.cumsum(wanted) - wanted), wanted)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Texts cut at every single space between visible characters, and the number of words of each."""
    runs = pc.match_substring_regex(texts, f"^ | $| {_WHITE}|{_WHITE} ").to_numpy(zero_copy_only=False).astype(bool)
    words = pc.split_pattern(texts, " ")
    if runs.any():
        others = pa.array([re.split(r"(?<=\S) (?=\S)", t) for t in texts.filter(pa.array(runs)).to_pylist()], words.type)
        order = np.arange(len(texts))
        order[runs] = len(texts) + np.arange(len(others))
        words = pa.concat_arrays([words, others]).take(pa.array(order))
    return words.flatten(), pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64)


def _byte_of() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: visible
    Latin-1 characters stand for themselves, the others follow from U+0100."""
    visible = [b for b in range(256) if chr(b).isprintable() and b != 32]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


def _flat(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids in a row, and how many each word has."""
    sizes = np.fromiter(map(len, ids), np.int64, len(ids))
    return np.fromiter(chain.from_iterable(ids), np.int64, int(sizes.sum())), sizes


class Aligner:
    """Aligns a byte-level BPE vocabulary (A) with a SentencePiece one (B)."""

    def __init__(self, tokenizer_file: str, model_file: str) -> None:
        import sentencepiece

        self.a, self.b = library_tokenizer(tokenizer_file), sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.a.encode_special_tokens = True  # their strings in texts are text
        bytes_of = _byte_of()
        self.a_bytes = [bytes(map(bytes_of.get, self.a.id_to_token(i))) for i in range(self.a.get_vocab_size(False))]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.b_bytes = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        self.lengths = [np.array(list(map(len, table)), np.int64) for table in (self.a_bytes, self.b_bytes)]
        self.decimal = np.array([str(i) for i in range(max(len(self.a_bytes), len(self.b_bytes)))], object)
        self.reset()

    def _encode_a(self, words: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        return words, *_flat([e.ids for e in self.a.encode_batch_fast([" " + w for w in words], add_special_tokens=False)])

    def _encode_b(self, words: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        return words, *_flat(self.b.encode(words, num_threads=1))

    def reset(self) -> None:
        """Forget the words met so far."""
        self.known = [WordIds(self._encode_a, KNOWN_WORDS), WordIds(self._encode_b, KNOWN_WORDS)]

    def align(self, words: pa.Array) -> dict[str, np.ndarray]:
        """The tokens, groups and links of distinct words, each with a space before it.

        A word that a vocabulary does not give back byte by byte is not
        ``whole`` and has no tokens.
        """
        ids, sizes = map(list, zip(*(known.of(words) for known in self.known), strict=True))
        texts = [" " + w for w in words.to_pylist()]
        whole = np.ones(len(words), bool)
        for side, size, table in zip(ids, sizes, (self.a_bytes, self.b_bytes), strict=True):
            pieces = [table[i] for i in side.tolist()]
            if b"".join(pieces) != "".join(texts).encode():
                ends = np.cumsum(size).tolist()
                whole &= [b"".join(pieces[s:e]) == t.encode() for s, e, t in zip([0, *ends], ends, texts, strict=False)]
        starts, ends = [], []
        for k, lengths in enumerate(self.lengths):
            ids[k], sizes[k] = ids[k][np.repeat(whole, sizes[k])].astype(np.int64), np.where(whole, sizes[k], 0)
            ends.append(np.cumsum(lengths[ids[k]]))
            starts.append(ends[k] - lengths[ids[k]])
        groups = coalesce(np.concatenate(starts), np.concatenate(ends))
        a, b = overlaps(starts[0], ends[0], starts[1], ends[1])
        word_of_a, word_of_b = (np.repeat(np.arange(len(words)), s) for s in sizes)
        pairs, positions = np.unique(ids[0][a] << 32 | ids[1][b], return_inverse=True)
        last_a = np.append(word_of_a[1:] != word_of_a[:-1], True)[: len(word_of_a)]
        group_ends = np.append(np.diff(groups[: len(word_of_a)]) > 0, True)[: len(word_of_a)] | last_a
        return {
            "whole": whole,
            "n_a": sizes[0],
            "n_b": sizes[1],
            "n_groups": np.bincount(word_of_a[group_ends], minlength=len(words)),
            "n_links": np.bincount(word_of_a[a], minlength=len(words)),
            "links": positions,
            "pairs": pairs,
            "groups": self._written(ids, groups, np.concatenate([word_of_a, word_of_b]), len(words)),
        }

    def _written(self, ids: list[np.ndarray], groups: np.ndarray, word: np.ndarray, n_words: int) -> np.ndarray:
        """Groups of each word as text: ``a1,a2|b1;a3|b2``."""
        side = np.repeat([0, 1], list(map(len, ids)))
        order = np.argsort(2 * groups + side, kind="stable")
        groups, side, word = groups[order], side[order], word[order]
        follows = np.where(np.diff(groups) > 0, ";", np.where(np.diff(side) > 0, "|", ",")).astype(object)
        follows[np.diff(word) > 0] = ""
        parts = (self.decimal[np.concatenate(ids)[order]] + np.append(follows, "")[: len(order)]).tolist()
        ends = np.cumsum(np.bincount(word, minlength=n_words)).tolist()
        return np.array(["".join(parts[s:e]) for s, e in zip([0, *ends], ends, strict=False)] + [None], object)[:-1]


@lru_cache(maxsize=1)
def _aligner(tokenizer_file: str, model_file: str) -> Aligner:
    return Aligner(tokenizer_file, model_file)


def _block(aligner: Aligner, doc_ids: pa.Array, texts: pa.Array) -> tuple[pa.Array, pa.Array, bytes]:
    """Documents, distinct pairs and packed links of one block."""
    words, per_text = split_words(texts)
    coded = words.dictionary_encode()
    found = aligner.align(coded.dictionary)
    rows = coded.indices.to_numpy().astype(np.int64)
    blank = pc.equal(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    kept = ~blank & (sum_by_text(~found["whole"][rows], per_text) == 0)
    rows, per_text = rows[np.repeat(kept, per_text)], np.where(kept, per_text, 0)
    counts = {c: sum_by_text(found[c][rows], per_text) for c in ("n_a", "n_b", "n_groups", "n_links")}
    written, ends = found["groups"][rows].tolist(), np.cumsum(per_text).tolist()
    groups = [";".join(written[s:e]) for s, e in zip([0, *ends], ends, strict=False)]
    columns = [doc_ids, *map(pa.array, counts.values()), pa.array(groups, pa.string())]
    links = found["links"][expand(found["n_links"], rows)].astype("<i4")
    times = np.bincount(links, minlength=len(found["pairs"]))
    ids = [pa.array((found["pairs"] >> 32).astype(np.int32)), pa.array((found["pairs"] & 0xFFFFFFFF).astype(np.int32))]
    pairs = pa.StructArray.from_arrays([*ids, pa.array(times)], ["a", "b", "links"])
    return pa.StructArray.from_arrays(columns, list(_FIELDS)), pairs, pa.compress(links.tobytes(), "zstd", asbytes=True)


def align(docs: DataFrame, tokenizer_file: str, model_file: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Aligned tokens of every whole text, in blocks of documents.

    Returns a row per block: ``documents`` has ``doc_id``, the numbers of
    tokens, groups and links, and ``groups`` as text (``a1,a2|b1;a3|b2``: ids
    of both vocabularies, group by group); ``pairs`` has the distinct linked
    ids and how many links hold them; ``links`` is for :func:`document_links`.
    Null and empty texts, and texts that a vocabulary does not give back
    unchanged, have no tokens.  Repeated rows and null ids pass through;
    other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(tokenizer_file, model_file)
        block = TaskContext.get().partitionId() << 32
        for part in (p for b in batches for p in text_slices(b, size=block_bytes)):
            documents, pairs, links = _block(aligner, part.column("doc_id"), part.column("text"))
            lists = [pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v) for v in (documents, pairs)]
            yield pa.RecordBatch.from_arrays([pa.array([block]), *lists, pa.array([links])], ["block", "documents", "pairs", "links"])
            block += 1
            pa.default_memory_pool().release_unused()
        aligner.reset()  # the process outlives the task

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(run, BLOCKS)


def pair_counts(blocks: DataFrame) -> DataFrame:
    """How many links of the corpus hold each pair of ids: ``a, b, links, best``.

    ``best`` marks the pairs that no other pair of the same ``b`` exceeds.
    """
    pairs = blocks.select(F.inline("pairs")).groupBy("a", "b").agg(F.sum("links").alias("links")).where("links > 0")
    most = pairs.groupBy("b").agg(F.max("links").alias("most"))
    return pairs.join(most, "b").select("a", "b", "links", (F.col("links") == F.col("most")).alias("best"))


def document_links(blocks: DataFrame, counts: DataFrame) -> DataFrame:
    """Every document with what the corpus says about its links.

    ``blocks`` are stored blocks of :func:`align` and ``counts`` their pair
    counts.  Returns the fields of ``documents``, ``n_best`` (links whose
    pair is a best one) and ``count_sum`` (sum of the links' counts).
    """
    wanted = blocks.select(F.col("block").alias("of_block"), F.posexplode("pairs").alias("position", "pair"))
    wanted = wanted.select("of_block", "position", "pair.a", "pair.b").join(counts, ["a", "b"])

    def sums(block: pa.Table, known: pa.Table) -> pa.Table:
        at = known.column("position").to_numpy()
        size = int(at.max()) + 1 if len(at) else 0
        times, best = np.zeros(size, np.int64), np.zeros(size, np.int64)
        times[at] = known.column("links").to_numpy()
        best[at] = known.column("best").to_numpy().astype(np.int64)
        documents = block.column("documents").combine_chunks().flatten()
        per_text = documents.field("n_links").to_numpy()
        packed = block.column("links")[0].as_py()
        links = np.frombuffer(pa.decompress(packed, 4 * int(per_text.sum()), "zstd"), "<i4") if per_text.any() else np.empty(0, np.int64)
        found = [pa.array(sum_by_text(v[links], per_text)) for v in (best, times)]
        return pa.table([*documents.flatten(), *found], [*_FIELDS, "n_best", "count_sum"])

    schema = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, n_best bigint, count_sum bigint"
    known = wanted.select("of_block", "position", "links", "best").groupBy("of_block")
    return blocks.select("block", "documents", "links").groupBy("block").cogroup(known).applyInArrow(sums, schema)
