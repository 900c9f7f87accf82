"""What a tokenizer makes of each word, worked out once per distinct word.

Tokenizers that never merge across a space give a word the same tokens
wherever it stands.  A whole text is then the concatenation of its words'
tokens, and a corpus needs one tokenizer call per distinct word instead of
one per occurrence.  Words stay in Arrow arrays: splitting, finding the
distinct ones and gathering their tokens are columnar operations.

The tables live in a worker process and hold at most ``capacity`` words; a
full table starts afresh, which costs time and never changes a result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 12 << 20
CAPACITY = 700_000
#: New words encoded at once: their arrays stay in the processor's cache.
BLOCK = 8192


def text_slices(batch: pa.RecordBatch, text: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch with about ``size`` bytes of text each.

    A single longer text is a part of its own.  Null texts become empty ones.
    """
    at = batch.schema.get_field_index(text)
    filled = pc.fill_null(batch.column(at).cast(pa.large_string()), "")
    batch = batch.set_column(at, text, filled)
    ends = np.cumsum(pc.binary_length(filled).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + size, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def split_at_spaces(
    texts: pa.Array, unsafe: str, split_unsafe: Callable[[str], list[str]]
) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in a row, and the number of words of each text.

    Texts are cut at every space, which the next word loses, and before every
    line end, which the next word keeps.  Those that match the pattern
    ``unsafe`` need other cuts; ``split_unsafe`` splits them instead.
    """
    odd = pc.match_substring_regex(texts, unsafe).to_numpy(zero_copy_only=False).astype(bool)
    words = pc.split_pattern(pc.replace_substring(texts, "\n", " \n"), " ")
    if odd.any():
        other = pa.array([split_unsafe(t) for t in texts.filter(pa.array(odd)).to_pylist()], words.type)
        order = np.arange(len(texts))
        order[odd] = len(texts) + np.arange(int(odd.sum()))
        words = pa.concat_arrays([words, other]).take(pa.array(order))
    return words.flatten(), pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64)


class WordTable:
    """Numbers each distinct word and hands new ones to ``add`` exactly once."""

    def __init__(self, capacity: int = CAPACITY) -> None:
        self.capacity = capacity
        self.reset()

    def reset(self) -> None:
        self.row_of: dict[str, int] = {}

    def add(self, words: list[str]) -> list[str]:
        """Store what belongs to new words; returns them in the order stored."""
        raise NotImplementedError

    def rows(self, words: pa.Array) -> np.ndarray:
        """The table row of every word."""
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [w for w in distinct if w not in self.row_of]
        if new and len(self.row_of) + len(new) > self.capacity:
            self.reset()
            new = distinct
        known = self.row_of
        if new:
            first = len(known)
            known.update(zip(self.add(new), range(first, first + len(new)), strict=True))
        rows = np.fromiter(map(known.__getitem__, distinct), np.int64, len(distinct))
        return rows[coded.indices.to_numpy()]


class WordCounts(WordTable):
    """Number of tokens of each word."""

    def __init__(self, count: Callable[[list[str]], list[int]], capacity: int = CAPACITY) -> None:
        self.count = count
        super().__init__(capacity)

    def reset(self) -> None:
        super().reset()
        self.counts = np.empty(0, np.int64)

    def add(self, words: list[str]) -> list[str]:
        self.counts = np.concatenate([self.counts, np.array(self.count(words), np.int64)])
        return words

    def of(self, words: pa.Array) -> np.ndarray:
        rows = self.rows(words)
        return self.counts[rows]


class WordIds(WordTable):
    """Token ids of each word.

    ``encode`` takes words and returns them in an order of its choice, with
    all their ids in that order and the number of ids of each.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], tuple[list[str], np.ndarray, np.ndarray]],
        capacity: int = CAPACITY,
    ) -> None:
        self.encode = encode
        super().__init__(capacity)

    def reset(self) -> None:
        super().reset()
        self.ids = np.empty(0, np.uint32)
        self.sizes = np.empty(0, np.int64)
        self.starts = np.empty(0, np.int64)

    def add(self, words: list[str]) -> list[str]:
        parts = [self.encode(words[i : i + BLOCK]) for i in range(0, len(words), BLOCK)]
        words = [w for p in parts for w in p[0]]
        ids, sizes = (np.concatenate([p[k] for p in parts]) for k in (1, 2))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
        self.ids = np.concatenate([self.ids, ids.astype(np.uint32)])
        self.sizes = np.concatenate([self.sizes, sizes])
        return words

    def of(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and the number of ids of each word."""
        rows = self.rows(words)
        sizes = self.sizes[rows]
        before = np.cumsum(sizes) - sizes
        index = np.repeat(self.starts[rows] - before, sizes)
        index += np.arange(len(index))
        return self.ids[index], sizes


def sum_by_text(values: np.ndarray, words_per_text: np.ndarray) -> np.ndarray:
    """Sum of the words' values for each text; a text without words has 0."""
    total = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(words_per_text)
    return total[ends] - total[ends - words_per_text]
