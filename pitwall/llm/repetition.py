"""Quality rules on length, symbols and repetition.

The words of a block of texts are numbered, and rolling hashes of their runs
are built up from two words to ten.  A run that is not repeated cannot be the
start of a longer one that is, so each length only looks at what the one
before it left.  The rules measure how many characters lie inside repeated
runs and repeated lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pitwall.llm.byte_features import text_bytes
from pitwall.llm.word_table import sum_by_text, text_slices

BLOCK_BYTES = 4 << 20
MIN_WORDS = 50
#: Length of the runs whose words are counted, and the share of words that may lie in repeated ones.
COUNTED_RUN, MOST_REPEATED = 3, 0.5
#: Share of characters that may lie in repeated runs of so many words, and in repeated lines.
MOST_IN_RUNS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
MOST_IN_LINES = 0.2
WHITE_SPACE = b"\t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
_STEP = np.uint64(0x9E3779B97F4A7C15)
SCHEMA = (
    "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "run_share double, line_share double, base_failed boolean, kept boolean"
)


def mixed(values: np.ndarray) -> np.ndarray:
    """Evenly spread 64-bit numbers, one for each value."""
    v = (values.astype(np.uint64) + np.uint64(1)) * _STEP
    v = (v ^ (v >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    v = (v ^ (v >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return v ^ (v >> np.uint64(31))


def _repeated(hashes: np.ndarray, text_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes occur twice or more within a text, and which have occurred before."""
    keys = hashes ^ mixed(text_of)
    order = np.argsort(keys, kind="stable")
    same = np.diff(keys[order]) == 0
    twice, again = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return twice | again, again


def _inside(starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of ``n`` words lie in a run of ``size`` words with one of these starts."""
    steps = np.zeros(n + 1, np.int64)
    steps[starts] += 1
    steps[starts + size] -= 1
    return np.cumsum(steps[:-1]) > 0


def repeated_runs(words: np.ndarray, per_text: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of 2 to ``longest`` words: which words lie in one that its
    text has twice or more, and which in one that has occurred before."""
    n = len(words)
    text_of = np.repeat(np.arange(len(per_text)), per_text)
    left = np.repeat(np.cumsum(per_text), per_text) - np.arange(n)  # words to the end of the text
    values = mixed(words)
    rolled, starts = values, np.arange(n)
    for size in range(2, longest + 1):
        rolled = rolled[:-1] * _STEP + values[size - 1 :]
        starts = starts[left[starts] >= size]
        twice, again = _repeated(rolled[starts], text_of[starts])
        yield size, _inside(starts[twice], size, n), _inside(starts[again], size, n)
        starts = starts[twice]


def repeated_lines(text: str) -> tuple[int, int]:
    """Lines with a word that equal an earlier line, and the characters of their words."""
    seen: set[str] = set()
    lines = chars = 0
    for line in text.split("\n"):
        if line in seen:
            size = sum(map(len, line.translate(_BLANKS).split(" ")))
            lines, chars = lines + (size > 0), chars + size
        seen.add(line)
    return lines, chars


_BLANKS = {c: " " for c in WHITE_SPACE}
_TO_SPACE = np.arange(256, dtype=np.uint8)
_TO_SPACE[list(WHITE_SPACE)] = ord(" ")


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in a row, and the number of words of each text."""
    data, sizes = text_bytes(texts)
    offsets = np.append(0, np.cumsum(sizes))
    spaced = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(_TO_SPACE[data]))
    lists = pc.split_pattern(spaced, " ")
    words = lists.flatten()
    filled = pc.greater(pc.binary_length(words), 0)
    per_list = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    return words.filter(filled), sum_by_text(filled.to_numpy(zero_copy_only=False).astype(np.int64), per_list)


def measure(doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    """All measures and the verdict of each text of a block."""
    words, n_words = _words(texts)
    chars = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    word_chars = sum_by_text(chars, n_words)
    codes = words.dictionary_encode().indices.to_numpy()
    lines = np.array([repeated_lines(t) for t in texts.to_pylist()], np.int64).reshape(-1, 2)
    run_share, kept = np.zeros(len(texts)), np.ones(len(texts), bool)
    in_runs = np.zeros(len(texts), np.int64)
    known = np.maximum(word_chars, 1)
    for size, twice, again in repeated_runs(codes, n_words, max(MOST_IN_RUNS)):
        if size == COUNTED_RUN:
            in_runs = sum_by_text(twice.astype(np.int64), n_words)
        if size in MOST_IN_RUNS:
            share = sum_by_text(chars * again, n_words) / known
            run_share = np.maximum(run_share, share)
            kept &= share <= MOST_IN_RUNS[size]
    line_share = lines[:, 1] / known
    failed = (n_words < MIN_WORDS) | (in_runs > MOST_REPEATED * n_words)
    kept &= ~failed & (line_share <= MOST_IN_LINES)
    symbols = pc.count_substring_regex(texts, f"[{SYMBOLS}]").cast(pa.int64())
    columns = [doc_ids, n_words, word_chars, symbols, lines[:, 0], in_runs, run_share, line_share, failed, kept]
    return pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], _NAMES)


_NAMES = [field.split()[0] for field in SCHEMA.split(", ")]


def quality_rules(docs: DataFrame) -> DataFrame:
    """Measures of every whole text, and whether it passes the rules.

    Returns a row per row of ``docs``.  Words end at ASCII white space:
    ``n_words`` and their ``word_chars``; ``n_symbols`` counts ``#*$%&|<>``;
    ``n_dup_lines`` the lines with a word that equal an earlier line;
    ``n_repeat_words`` the words in runs of three that the text has twice or
    more.  ``run_share`` is the largest share of the words' characters inside
    runs of five to ten words that have occurred before, ``line_share`` that
    inside such lines.  ``base_failed`` texts are too short or mostly repeat themselves;
    ``kept`` texts also stay within the limits on both shares.  Null and empty
    texts have no words and fail.  Repeated rows and null ids pass through;
    other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in text_slices(b, size=BLOCK_BYTES)):
            yield measure(part.column("doc_id"), part.column("text"))

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(run, SCHEMA)
