"""Repair of made-up conversations, against a plain search over all edits."""

import hashlib
import random
import re
from functools import lru_cache

import numpy as np

from pitwall.llm import conversation_repair, queries

STATES = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
NAMES = {"u": "user", "a": "assistant"}


def plain(turns):
    """Faults and the cheapest repair, with the least audit of all."""
    seen, rows = set(), []
    for role, text in turns:
        ends = re.findall("[^ \t-\r]", text)
        fault = "blank" if not ends else "duplicate" if (role, text) in seen else "truncated" if ends[-1] not in ".!?" else ""
        seen.add((role, text))
        rows.append((role, text, fault))

    @lru_cache(maxsize=None)
    def best(k, state, inserted=0):
        found = [(0, "", ())] if k == len(rows) and state in ("", "a") else []
        nexts = [t for t in STATES[state].values() if t in NAMES]

        def go(cost, edit, said, *to):
            more, audit, rest = best(*to)
            found.append((cost + more, edit + audit, said + rest))

        if inserted < 2:
            go(5, "I", (NAMES[nexts[0]] + ":",), k, nexts[0], inserted + 1)
        if k < len(rows):
            role, text, fault = rows[k]
            go(2, "D", (), k + 1, state)
            if fault not in ("blank", "duplicate"):
                more = 5 * (fault == "truncated")
                if role[:1] in STATES[state]:
                    go(more, "K", (f"{role}:{text}",), k + 1, role[:1])
                go(1 + more, "R", (f"{NAMES[nexts[0]]}:{text}",), k + 1, nexts[0])
        return min(found, default=(10**6, "", ()))

    cost, audit, said = best(0, "")
    faults = [sum(f == name for *_, f in rows) for name in ("blank", "duplicate", "truncated")]
    illegal = sum(a[:1] + b[:1] not in ("su", "ua", "au") for (a, *_), (b, *_) in zip(rows, rows[1:], strict=False))
    return *faults, illegal, cost, audit, hashlib.sha256("\n".join(said).encode()).hexdigest()


def made_up_conversations(n=600):
    choice = random.Random(17)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "", "usher"]
    texts = ["One.", "Two!", "Three? ", "no end", "", " \v", "a.\nb", "\x85"] + [f"Line {k}." for k in range(30)]
    return {k: [(choice.choice(roles), choice.choice(texts)) for _ in range(choice.randint(1, 11))] for k in range(n)}


def test_repairs_are_the_cheapest_and_first_in_the_alphabet(spark):
    made = made_up_conversations()
    rows = [(k, turn, role, text) for k, turns in made.items() for turn, (role, text) in enumerate(turns)]
    df = spark.createDataFrame(rows[::-1] + [(-5, None, None, None)], "conv_id long, turn long, role string, text string")
    every = df.select("conv_id").union(spark.createDataFrame([(-7,)], "conv_id long"))
    found = {r.conv_id: tuple(r)[1:] for r in queries.repaired_conversations(df.selectExpr("*", "1 cost"), every).collect()}
    assert {k: found[k][1:] for k in made} == {k: plain(turns) for k, turns in made.items()}
    nothing = hashlib.sha256(b"").hexdigest()
    assert found[-5] == (0, 1, 0, 0, 0, 2, "D", nothing)
    assert found[-7] == (0, 0, 0, 0, 0, 0, "", nothing)


def test_missing_turn_numbers_of_a_long_conversation(spark):
    # Made-up turns; some numbers occur twice, and some are missing.
    numbers = sorted([k for k in range(9_000) if k % 10] + list(range(1, 9_000, 7)))
    numbers = [k for k in numbers if k % 10]
    rows = [(1, k, "user" if n % 2 == 0 else "assistant", f"Text {n}.") for n, k in enumerate(numbers)] + [(1, None, "system", "Rules.")]
    ordered = conversation_repair.ordered_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(6))
    row = conversation_repair.audits(ordered).first()
    assert row.gaps == max(numbers) - min(numbers) + 1 - len(set(numbers))
    assert len(row.audit) >= len(rows)


def test_a_block_does_what_its_turns_do():
    table = conversation_repair.BlockTable()
    choice = random.Random(3)
    for _ in range(300):
        symbols = [choice.randrange(16) for _ in range(choice.randint(0, 14))]
        costs = conversation_repair.END
        for symbol in reversed(symbols):
            costs = conversation_repair._before(costs, symbol)
        cost, edits = table.repair(np.array(symbols, np.int64))
        assert cost == costs[conversation_repair.START]
        assert len(edits) - edits.count("I") == len(symbols)


def test_no_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert queries.repaired_conversations(none, none).collect() == []
