"""Conversations as token sequences with a loss mask.

A conversation starts with ``<s>``, and every turn becomes ``[INST]`` role
``[/INST]`` text ``</s>``.  Roles and texts are encoded separately as plain
text, and the four marks are reserved ids beyond the vocabulary, so nothing
said in a conversation can turn into a mark.  Control strings inside texts
are also escaped, so that the formatted text can be parsed as well.  The loss
mask covers the texts of assistant turns.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.token_counts import library_tokenizer
from pitwall.llm.word_table import text_slices

BEGIN, END, OPEN, CLOSE = MARKS = ("<s>", "</s>", "[INST]", "[/INST]")
TRAINED_ROLE = "assistant"
# A backslash after the first character disarms a control string; one that
# already holds backslashes gets one more.
_CONTROL = re.compile(r"(<|\[)(\\*)(?=/?s>|/?INST\])")
_ESCAPED = re.compile(r"(<|\[)\\(\\*)(?=/?s>|/?INST\])")
TURNS = "conv_id bigint, position bigint, token_ids binary, loss_mask binary"


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


@lru_cache(maxsize=2)
def _tokenizer(tokenizer_file: str):
    tokenizer = library_tokenizer(tokenizer_file)
    tokenizer.encode_special_tokens = True  # their strings in texts are text
    return tokenizer


def assemble(segments: list[tuple[list[int], bool]]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all segments in a row, and the mask of those that are trained on.

    The mask is the prefix sum of steps up and down at the segments' borders.
    """
    ends = np.cumsum([0] + [len(ids) for ids, _ in segments])
    steps = np.zeros(ends[-1] + 1, np.int64)
    trained = np.array([t for _, t in segments], np.int64)
    np.add.at(steps, ends[:-1], trained)
    np.add.at(steps, ends[1:], -trained)
    return np.array([i for ids, _ in segments for i in ids], "<u4"), np.cumsum(steps)[:-1].astype(np.uint8)


def _mark_ids(tokenizer) -> list[int]:
    """Ids of the marks, which follow those of the vocabulary."""
    return [tokenizer.get_vocab_size() + k for k in range(len(MARKS))]


def format_conversations(turns: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token ids and loss mask of every turn of every conversation.

    ``turns`` has columns ``conv_id``, ``turn``, ``role`` and ``text``.
    Returns a row per row, and one before them that begins the conversation:
    ``conv_id``, ``position`` (-1 for the beginning, then growing by turn,
    with gaps), ``token_ids`` (little-endian unsigned 32-bit) and
    ``loss_mask`` (a byte per id).  The rows of a conversation in order are
    its sequence.  Turns with equal numbers are ordered by role and text, null
    numbers come first; null roles and texts count as empty; rows with a null
    ``conv_id`` form one conversation.  Other columns are not read.

    Turns are dealt by ranges, so a very long conversation is encoded by many
    tasks.
    """
    order = ["conv_id", "turn", "role", "text"]
    rows = turns.select(*(F.col(c).cast("bigint") for c in order[:2]), *(F.coalesce(c, F.lit("")).alias(c) for c in order[2:]))
    ordered = rows.repartitionByRange(*order[:2]).sortWithinPartitions(*order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_file)
        _, end, opening, closing = ([i] for i in _mark_ids(tokenizer))
        for part in (p for b in batches for p in text_slices(b)):
            roles, texts = (part.column(c).to_pylist() for c in ("role", "text"))
            said = list(dict.fromkeys(roles))  # few, so each is encoded once
            coded = [e.ids for e in tokenizer.encode_batch_fast([escape(t) for t in said + texts], add_special_tokens=False)]
            role_ids = dict(zip(said, coded, strict=False))
            marked = [
                assemble([(opening, False), (role_ids[role], False), (closing, False), (ids, role == TRAINED_ROLE), (end, False)])
                for role, ids in zip(roles, coded[len(said) :], strict=True)
            ]
            packed = [pa.array([m[k].tobytes() for m in marked], pa.binary()) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays(
                [part.column("conv_id"), part.column("position"), *packed], ["conv_id", "position", "token_ids", "loss_mask"]
            )

    said = ordered.select("conv_id", F.monotonically_increasing_id().alias("position"), "role", "text").mapInArrow(run, TURNS)
    begin, mask = assemble([(_mark_ids(_tokenizer(tokenizer_file))[:1], False)])
    return said.union(
        rows.select("conv_id").distinct().select("conv_id", F.lit(-1), F.lit(begin.tobytes()), F.lit(mask.tobytes()))
    )


def read_turns(formatted: DataFrame, tokenizer_file: str) -> DataFrame:
    """The texts that formatted conversations hold, unescaped.

    Returns a row per row: ``conv_id``, ``position``, ``role`` and ``text``
    (null for the beginning of a conversation), ``trained`` (the text under
    the loss mask) and ``chars`` (length with marks and escapes).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_file)
        size = tokenizer.get_vocab_size()

        @lru_cache(maxsize=16)  # roles recur, and a trained text is read twice
        def text_of(ids: bytes) -> str:
            return tokenizer.decode(np.frombuffer(ids, "<u4").tolist(), skip_special_tokens=False)

        def decode(ids: np.ndarray) -> str:
            return text_of(ids.tobytes())

        def read(tokens: bytes, mask: bytes) -> tuple:
            ids, trained = np.frombuffer(tokens, "<u4"), np.frombuffer(mask, np.uint8).astype(bool)
            marks = np.flatnonzero(ids >= size)
            chars = sum(len(MARKS[ids[m] - size]) for m in marks)
            if len(marks) == 1:
                return None, None, "", chars
            opening, closing, end = marks
            role, text = decode(ids[opening + 1 : closing]), decode(ids[closing + 1 : end])
            return unescape(role), unescape(text), unescape(decode(ids[trained])), chars + len(role) + len(text)

        names = ["conv_id", "position", "role", "text", "trained", "chars"]
        types = [pa.string(), pa.string(), pa.string(), pa.int64()]
        for batch in batches:
            found = [read(*r) for r in zip(*(batch.column(c).to_pylist() for c in ("token_ids", "loss_mask")), strict=True)]
            columns = [pa.array([r[k] for r in found], t) for k, t in enumerate(types)]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("position"), *columns], names)

    return formatted.mapInArrow(run, "conv_id bigint, position bigint, role string, text string, trained string, chars bigint")


class _Digest:
    """What has been read of one conversation; texts are not kept."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id, self.turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
        self.said, self.trained = hashlib.sha256(), hashlib.sha256()

    def add(self, role: str | None, text: str | None, trained: str, chars: int) -> None:
        self.chars += chars
        if role is not None:
            self.turns += 1
            self.said.update(f"{role}\n{text}\n".encode())
            self.trained.update(trained.encode())
            self.loss_chars += len(trained)

    def row(self) -> tuple:
        return self.conv_id, self.turns, self.said.hexdigest(), self.loss_chars, self.trained.hexdigest(), self.chars


def conversation_digests(formatted: DataFrame, tokenizer_file: str) -> DataFrame:
    """Reads formatted conversations back and sums each one up.

    Returns per conversation: ``conv_id``, ``n_turns``, ``turns_sha256`` (of
    role, line end, text, line end for each turn), ``loss_chars`` and
    ``loss_sha256`` (of all text under the loss mask) and ``formatted_chars``
    (of the formatted text with marks and escapes).  A digest needs its texts
    one after another, so only the hashing of a conversation is one task's
    work; the turns stream through, and it may be of any length.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table(done: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r[k] for r in done], t) for k, t in enumerate(types)], names)

        current = None
        for batch in batches:
            done = []
            for conv_id, _, *turn in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if current is None or current.conv_id != conv_id:
                    done += [current.row()] if current else []
                    current = _Digest(conv_id)
                current.add(*turn)
            yield table(done)
        if current:
            yield table([current.row()])

    return (
        read_turns(formatted, tokenizer_file)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "position")
        .mapInArrow(
            run,
            "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint",
        )
    )
