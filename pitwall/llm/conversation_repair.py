"""Repairs the structure of conversations at the least cost.

A sound conversation has an optional system turn and then pairs of a user and
an assistant turn.  Turns are kept, deleted, given another role, or inserted.
What the rest of a conversation costs from each of the four states is a small
vector; less its smallest value, only some twenty different ones exist.  For
every block of three turns, a table says which vector lies before the block if
a given one lies behind it, and what that adds to the cost.  Conversations are
looked up in it from their end.  The edits are then read from the beginning,
where each block is expanded once more from the vector behind it; of equally
cheap edits, the first in the alphabet is taken at every turn.

A turn is one character to this search, so a conversation takes no more
memory there than its list of edits.  Its texts only stream by.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.storage import stored
from pitwall.llm.word_table import text_slices

WHITE_SPACE = " \t\n\x0b\x0c\r"
DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5
#: Turns in a block of the table, and turns of a conversation that are gathered at once.
BLOCK, CHUNK_BITS = 3, 12

ROLES = ["system", "user", "assistant"]
FAULTS = [None, "blank", "duplicate", "truncated"]
START, SYSTEM, USER, ASSISTANT = range(4)
#: State after a turn whose role is expected, by state and role; the turn that can be inserted leads to the last column.
_AFTER = {START: {0: SYSTEM, 1: USER}, SYSTEM: {1: USER}, USER: {2: ASSISTANT}, ASSISTANT: {1: USER}}
_NEXT = [USER, USER, ASSISTANT, USER]
_NEVER = 1 << 20
#: Stands for no turn, and fills up the last block.
_PADDING = len(FAULTS) * (len(ROLES) + 1)
AUDITS = "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"


def _moves(state: int, symbol: int) -> Iterator[tuple[str, int, int]]:
    """Edits of a turn in a state: edit, cost and state after it, in alphabetical order."""
    role, fault = divmod(symbol, len(FAULTS))
    yield DELETE, COSTS[DELETE], state
    if FAULTS[fault] not in ("blank", "duplicate"):
        more = TRUNCATED_COST * (FAULTS[fault] == "truncated")
        if role in _AFTER[state]:
            yield KEEP, COSTS[KEEP] + more, _AFTER[state][role]
        yield REROLE, COSTS[REROLE] + more, _NEXT[state]


def _with_insertions(costs: list[int]) -> tuple[int, ...]:
    """Costs if turns may be inserted first; two in a row are always enough."""
    for _ in range(2):
        costs = [min(c, COSTS[INSERT] + costs[_NEXT[s]]) for s, c in enumerate(costs)]
    return tuple(costs)


END = _with_insertions([0, _NEVER, _NEVER, 0])


@lru_cache(maxsize=None)
def _before(costs: tuple[int, ...], symbol: int) -> tuple[int, ...]:
    """Costs before a turn, given those behind it."""
    if symbol == _PADDING:
        return costs
    return _with_insertions([min(c + costs[to] for _, c, to in _moves(s, symbol)) for s in range(4)])


class BlockTable:
    """For every vector and block of turns: the vector before the block and what it adds."""

    def __init__(self) -> None:
        self.vectors, rows = [END], []
        number = {END: 0}
        for vector in self.vectors:  # grows while new vectors turn up
            row = []
            for symbol in range(_PADDING + 1):
                costs = _before(vector, symbol)
                least = min(costs)
                normal = tuple(c - least for c in costs)
                if normal not in number:
                    number[normal] = len(number)
                    self.vectors.append(normal)
                row.append((number[normal], least))
            rows.append(row)
        one, added = np.moveaxis(np.array(rows), 2, 0)
        before, total = one, added
        for _ in range(BLOCK - 1):  # one more turn in front
            total = (total[:, None, :] + added[before].transpose(0, 2, 1)).reshape(len(rows), -1)
            before = one[before].transpose(0, 2, 1).reshape(len(rows), -1)
        self.before, self.added = before.tolist(), total.tolist()
        self.places = (_PADDING + 1) ** np.arange(BLOCK)[::-1]
        self.expand = lru_cache(maxsize=1 << 16)(self._expand)

    def _expand(self, block: int, behind: int, state: int) -> tuple[str, int]:
        """The edits of one block and the state after it."""
        symbols = [block // int(p) % (_PADDING + 1) for p in self.places]
        costs = [self.vectors[behind]]
        for symbol in reversed(symbols):
            costs.append(_before(costs[-1], symbol))
        edits = ""
        for symbol, here, after in zip(symbols, costs[:0:-1], costs[-2::-1], strict=True):
            while symbol != _PADDING:
                found = next((m for m in _moves(state, symbol) if m[1] + after[m[2]] == here[state]), None)
                # An insertion comes after a deletion in the alphabet, and before the other edits.
                if (found is None or found[0] > INSERT) and COSTS[INSERT] + here[_NEXT[state]] == here[state]:
                    edits, state = edits + INSERT, _NEXT[state]
                    continue
                edits, state = edits + found[0], found[2]
                break
        return edits, state

    def repair(self, symbols: np.ndarray) -> tuple[int, str]:
        """The least cost and the edits of a conversation."""
        filled = np.full(-(-len(symbols) // BLOCK) * BLOCK, _PADDING)
        filled[: len(symbols)] = symbols
        blocks = (filled.reshape(-1, BLOCK) @ self.places).tolist()
        behind, cost, vector = [], 0, 0
        for block in reversed(blocks):
            behind.append(vector)
            cost += self.added[vector][block]
            vector = self.before[vector][block]
        parts, state = [], START
        for block, vector_behind in zip(blocks, reversed(behind), strict=True):
            edits, state = self.expand(block, vector_behind, state)
            parts.append(edits)
        parts.append(INSERT * (END[state] // COSTS[INSERT]))
        return cost + self.vectors[vector][START], "".join(parts)


@lru_cache(maxsize=1)
def _table() -> BlockTable:
    return BlockTable()


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Turns with their ``position``, which grows along every conversation.

    Null turn numbers come first; turns with equal numbers are ordered by role
    and text.  Rows are dealt by ranges, so that many tasks share a long
    conversation, and stored, so that positions stay as they are.
    """
    order = ["conv_id", "turn", "role", "text"]
    rows = turns.select(*(F.col(c).cast("bigint") for c in order[:2]), *(F.coalesce(c, F.lit("")).alias(c) for c in order[2:]))
    ordered = rows.repartitionByRange(*order[:2]).sortWithinPartitions(*order)
    return stored(ordered.select("*", F.monotonically_increasing_id().alias("position")), "ordered-turns")


def _symbol(first: Column) -> Column:
    """Role and first fault of a turn as one character."""
    said = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = (
        F.when(said == "", FAULTS.index("blank"))
        .when(~first, FAULTS.index("duplicate"))
        .when(~F.right(said, F.lit(1)).isin(*".!?"), FAULTS.index("truncated"))
        .otherwise(0)
    )
    role = F.lit(len(ROLES))
    for k, name in enumerate(ROLES):
        role = F.when(F.col("role").startswith(name[0]), k).otherwise(role)
    return F.char(ord("A") + role * len(FAULTS) + fault)


def audits(ordered: DataFrame) -> DataFrame:
    """Faults of every conversation and the cheapest edits that repair it.

    Returns ``conv_id``; ``gaps`` (turn numbers missing between the smallest
    and the largest); how many turns are ``blank``, ``duplicate`` (role and
    text seen before) or else ``truncated`` (no end of a sentence); how many
    neighbours are ``illegal``; the ``cost`` and the edits' initials in order
    (``audit``): Delete, Insert, Keep or Rerole.
    """
    rows = ordered.select("conv_id", "turn", "role", "text", "position", F.sha2("text", 256).alias("digest"))
    firsts = rows.groupBy("conv_id", "role", "digest").agg(F.min("position").alias("position")).select("position", F.lit(True).alias("first"))
    turn = F.struct("position", "turn", _symbol(F.coalesce("first", F.lit(False))).alias("symbol"))
    marked = rows.join(firsts, "position", "left").select("conv_id", F.shiftright("position", CHUNK_BITS).alias("chunk"), turn.alias("t"))
    numbers = F.array_compact(F.array_distinct("t.turn"))
    chunks = marked.groupBy("conv_id", "chunk").agg(F.array_sort(F.collect_list("t")).alias("t")).select(
        "conv_id",
        F.struct(
            "chunk",
            F.array_join("t.symbol", "").alias("symbols"),
            F.array_min("t.turn").alias("low"),
            F.array_max("t.turn").alias("high"),
            F.size(numbers).alias("turns"),
        ).alias("c"),
    )
    whole = chunks.groupBy("conv_id").agg(F.array_sort(F.collect_list("c")).alias("c"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            found = [_audit(c) for c in batch.column("chunks").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), *(pa.array(v) for v in zip(*found, strict=True))], [f.split()[0] for f in AUDITS.split(", ")]
            )

    return whole.select("conv_id", F.col("c").alias("chunks")).mapInArrow(run, AUDITS)


def _audit(chunks: list[dict]) -> tuple[int, int, int, int, int, int, str]:
    symbols = np.frombuffer("".join(c["symbols"] for c in chunks).encode(), np.uint8).astype(np.int64) - ord("A")
    roles, faults = np.divmod(symbols, len(FAULTS))
    numbered = [c for c in chunks if c["turns"]]
    # A turn number may go on in the next chunk.
    distinct = sum(c["turns"] for c in numbered) - sum(a["high"] == b["low"] for a, b in zip(numbered, numbered[1:], strict=False))
    gaps = numbered[-1]["high"] - numbered[0]["low"] + 1 - distinct if numbered else 0
    legal = np.isin(roles[:-1] * 4 + roles[1:], [0 * 4 + 1, 1 * 4 + 2, 2 * 4 + 1])
    return gaps, *(int((faults == k).sum()) for k in (1, 2, 3)), int((~legal).sum()), *_table().repair(symbols)


def repaired_turns(ordered: DataFrame, audit: DataFrame) -> DataFrame:
    """The turns after all edits: ``conv_id``, ``place`` (from 0), ``role`` and ``text``.

    The turns of a conversation follow each other in one partition.
    """
    edits = audit.select("conv_id", F.lit(-1).cast("bigint").alias("position"), F.col("audit").alias("role"), F.lit("").alias("text"))
    rows = edits.union(ordered.select("conv_id", "position", "role", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, edits, at, state, place, made = None, "", 0, START, 0, []

        def say(role: str, text: str) -> None:
            nonlocal state, place
            made.append((conv_id, place, role, text))
            place += 1

        def insert() -> None:
            nonlocal at, state
            while edits[at : at + 1] == INSERT:
                state = _NEXT[state]
                say(ROLES[state - 1], "")
                at += 1

        def table() -> pa.RecordBatch:
            columns = [pa.array([m[k] for m in made], t) for k, t in enumerate([pa.int64(), pa.int64(), pa.string(), pa.string()])]
            made.clear()
            return pa.RecordBatch.from_arrays(columns, ["conv_id", "place", "role", "text"])

        for part in (p for b in batches for p in text_slices(b)):
            for of, position, role, text in zip(*(c.to_pylist() for c in part.columns), strict=True):
                insert()
                if position < 0:
                    conv_id, edits, at, state, place = of, role, 0, START, 0
                    continue
                edit, at = edits[at], at + 1
                if edit == REROLE:
                    state = _NEXT[state]
                    say(ROLES[state - 1], text)
                elif edit == KEEP:
                    state = _AFTER[state]["sua".index(role[0])]
                    say(role, text)
            yield table()
        insert()
        yield table()

    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "position").mapInArrow(
        run, "conv_id bigint, place bigint, role string, text string"
    )


def conversation_hashes(repaired: DataFrame) -> DataFrame:
    """SHA-256 of the lines ``role:text`` of each conversation, for turns that
    follow each other as :func:`repaired_turns` returns them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, digest = None, None
        for part in (p for b in batches for p in text_slices(b)):
            done = []
            for of, place, role, text in zip(*(c.to_pylist() for c in part.columns), strict=True):
                if place == 0:
                    done += [(conv_id, digest.hexdigest())] if digest else []
                    conv_id, digest = of, hashlib.sha256()
                digest.update(f"{chr(10) * (place > 0)}{role}:{text}".encode())
            yield _hashes(done)
        if digest:
            yield _hashes([(conv_id, digest.hexdigest())])

    return repaired.mapInArrow(run, "conv_id bigint, repaired_sha256 string")


def _hashes(done: list[tuple]) -> pa.RecordBatch:
    columns = [pa.array([d[0] for d in done], pa.int64()), pa.array([d[1] for d in done], pa.string())]
    return pa.RecordBatch.from_arrays(columns, ["conv_id", "repaired_sha256"])
