"""Conversation repair against a search through all edits.

All turns are made up for these tests.
"""

from __future__ import annotations

from collections import defaultdict
from functools import lru_cache
from random import Random

import pytest

from solvestats.llm import turn_repair
from solvestats.llm.turn_repair import RepairedConversations

SPACE = " \t\n\r\x0b\x0c"
NEXT = {"": "user", "s": "user", "u": "assistant", "a": "user"}


def _repair(rows: list[tuple]) -> tuple:
    """Figures, edits and repaired turns of one conversation, the slow way."""
    rows = sorted(((t, r or " " if r is None else r, " " if x is None else x) for t, r, x in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    turns = [t for t, _, _ in rows if t is not None]
    faults, seen = [], set()
    for _, role, text in rows:
        said = text.strip(SPACE)
        faults.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else "")
        seen.add((role, text))

    @lru_cache(None)
    def best(i: int, last: str, inserted: int) -> tuple:
        ways = [(0, "", ())] if i == len(rows) and last in ("", "a") else []
        if i < len(rows):
            _, role, text = rows[i]
            cost, letters, out = best(i + 1, last, 0)
            ways.append((cost + 4, "D" + letters, out))
            if faults[i] not in ("blank", "duplicate"):
                kept = role[:1] == NEXT[last][0] or (last, role[:1]) == ("", "s")
                for edit, own, price in [("K", role, 0)] * kept + [("R", NEXT[last], 3)]:
                    cost, letters, out = best(i + 1, own[0], 0)
                    ways.append((cost + price + 3 * (faults[i] == "truncated"), edit + letters, ((own, text), *out)))
        if inserted < 3:
            cost, letters, out = best(i, NEXT[last][0], inserted + 1)
            ways.append((cost + 3, "I" + letters, ((NEXT[last], ""), *out)))
        return min(ways, default=(10**6, "", ()))

    cost, audit, out = best(0, "", 0)
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, out


def _conversations() -> dict:
    rng = Random(3)
    roles, texts = ["user", "assistant", "system", "tool", None, ""], ["Yes.", "No!", "Why", "", " \n", None, "So. ", "Who? ", "é?"]
    made = {i: [(rng.choice([*range(9), None]), rng.choices(roles, [8, 8, 2, 1, 1, 1])[0], rng.choice(texts)) for _ in range(rng.randrange(1, 14))]
            for i in range(60)}
    # One much longer than the rest, one of a single repeated turn, one without an id.
    made[60] = [(i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(90) if i % 11]
    made[61] = [(0, "user", "Again.")] * 40
    made[None] = made[0]
    return made


@pytest.mark.parametrize("chunk_bits", [16, 2])
def test_repair_equals_full_search(spark, monkeypatch, chunk_bits):
    monkeypatch.setattr(turn_repair, "CHUNK_BITS", chunk_bits)
    made = _conversations()
    rows = [(c, *turn, "x", 1) for c, turns in made.items() for turn in turns]
    repaired = RepairedConversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string, copies long").repartition(5))
    want = {c: _repair(turns) for c, turns in made.items()}
    got = repaired.audit().collect()
    assert len(got) == len(made)
    assert {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for r in got} == {c: w[:-1] for c, w in want.items()}
    turns = defaultdict(list)
    for r in sorted(repaired.turns().collect(), key=lambda r: (r.place, r.nth)):
        turns[r.conv_id].append((r.role, r.text))
    assert {c: tuple(t) for c, t in turns.items()} == {c: w[-1] for c, w in want.items() if w[-1]}


def test_no_turns(spark):
    repaired = RepairedConversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert repaired.audit().count() == repaired.turns().count() == 0
