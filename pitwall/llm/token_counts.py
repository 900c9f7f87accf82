"""Token counts of whole texts, without their ids.

The tokenizers library counts the pieces of a pre-token (a word with the space
before it) once, when a worker process first meets it.  These counts are joined
to the frequencies of the pre-tokens in each document, and summed.  Both sides
cover a few megabytes of text at a time, so that nothing is shuffled.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pitwall.llm.word_table import WordCounts, split_at_spaces, text_slices

#: White space of any kind next to a space: the tokenizer treats such a run as one.
_WHITE = r"[\s\x0b\x1c-\x1f\x{85}\pZ]"


def library_tokenizer(tokenizer_file: str):
    """The tokenizer, running in the calling thread, without truncation or padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def word_frequencies(words: pa.Array, per_text: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """How often each text has each of its words.

    ``words`` are those of all texts in a row, ``per_text`` of each.  Returns
    the distinct words, and for every text and word that it has: the number
    of the text, the number of the word, and how often it occurs there.
    """
    coded = words.dictionary_encode()
    n = max(1, len(coded.dictionary))
    pairs = np.repeat(np.arange(len(per_text)) * n, per_text) + coded.indices.to_numpy()
    pairs, times = np.unique(pairs, return_counts=True)
    return coded.dictionary, pairs // n, pairs % n, times


class PieceCounter:
    """Counts the tokens of whole texts for a byte-level BPE vocabulary."""

    def __init__(self, tokenizer_file: str) -> None:
        self.tokenizer = library_tokenizer(tokenizer_file)
        self.spaced = WordCounts(lambda words: self._count([w if w.startswith("\n") else " " + w for w in words]))
        self.first = WordCounts(self._count)

    def _count(self, texts: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    @staticmethod
    def _split(text: str) -> list[str]:
        """Cuts only where a single space stands between two visible characters."""
        return re.split(r"(?<=\S) (?=\S)", text)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of each text."""
        unsafe = rf"^\n|\n$| {_WHITE}|{_WHITE} |\n{_WHITE}|{_WHITE}\n"
        words, per_text = split_at_spaces(texts, unsafe, self._split)
        # No space stands before the first word of a text.
        first = np.cumsum(per_text) - per_text
        tokens = self.first.of(words.take(pa.array(first)))
        spaced = np.ones(len(words), bool)
        spaced[first] = False
        distinct, text, word, times = word_frequencies(words.filter(pa.array(spaced)), per_text - 1)
        np.add.at(tokens, text, self.spaced.of(distinct)[word] * times)
        return tokens


@lru_cache(maxsize=2)
def _counter(tokenizer_file: str) -> PieceCounter:
    return PieceCounter(tokenizer_file)


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int) -> DataFrame:
    """Size of every whole text in bytes and tokens.

    Returns a row per row of ``docs``: ``doc_id``, ``n_bytes``, ``n_tokens``
    and ``over_limit`` (more tokens than ``limit``).  No begin, end or other
    special token is added; special strings inside texts count as the library
    counts them.  A null text counts as empty and has no tokens; repeated rows
    and null ids pass through; other columns of ``docs`` are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer_file)
        for part in (p for b in batches for p in text_slices(b)):
            texts = part.column("text")
            tokens = counter.count(texts)
            sizes = pc.cast(pc.binary_length(texts), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), sizes, pa.array(tokens), pa.array(tokens > limit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(
        run, "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean"
    )
