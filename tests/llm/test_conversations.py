"""Conversation repair against an exhaustive search over all edits."""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache

from hubstar.llm.conversations import Repair, repair_conversations, repair_summaries

FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}


def cheapest(turns: tuple[tuple[str, bool, bool], ...]) -> tuple[int, str]:
    """(cost, initials) of the best edits of (role's initial, must go, truncated), by trying all."""
    @lru_cache(None)
    def after(i: int, ending: str, inserted: int) -> tuple[int, str]:
        step = lambda cost, edit, rest: (cost + rest[0], edit + rest[1])
        ways = [(0, "")] if i == len(turns) and ending in ("", "a") else []
        following = FOLLOWS[ending]
        if inserted < 3:
            ways.append(step(2, "I", after(i, following, inserted + 1)))
        if i < len(turns):
            role, must_go, truncated = turns[i]
            ways.append(step(3, "D", after(i + 1, ending, 0)))
            if not must_go:
                ways.append(step(2 + truncated, "R", after(i + 1, following, 0)))
                if role == following or role == "s" and not ending:
                    ways.append(step(truncated, "K", after(i + 1, role, 0)))
        return min(ways, default=(10 ** 9, ""))
    return after(0, "", 0)


def edits(turns) -> str:
    repair = Repair()
    found = [e for t in turns for e in repair.add(*t, None)]
    return "".join(e.initials for e in [*found, *repair.finish()])


def test_cheapest_edits():
    draw = random.Random(5)
    for _ in range(5000):
        turns = tuple((draw.choice("suaut"), must_go, not must_go and draw.random() < 0.2)
                      for must_go in (draw.random() < 0.15 for _ in range(draw.randint(0, 9))))
        assert edits(turns) == cheapest(turns)[1], turns


def test_memory_is_freed_once_survivors_agree():
    repair, waiting, most = Repair(), 0, 0
    for i in range(3000):
        waiting += 1 - len(list(repair.add("ua"[i % 2], i % 50 == 49, False, None)))
        most = max(most, waiting)
    assert most < 60


#: Made-up chat turns: conversation, number, role, text.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "assistant", "Because."),
    (2, None, "assistant", "Hello."), (2, 3, "user", "cut off"), (2, 3, "user", "cut off"), (2, 7, None, None),
    (3, 1, "tool", "{}"), (3, 1, "tool", "[]"),
    (None, 5, "user", "  "),
    (4, 0, "user", "x" * 100_000 + "."), (4, 1, "user", "漢字。"),
]


def test_tables_with_odd_rows(spark):
    rows = spark.createDataFrame([(*t, "clash") for t in TURNS], "conv_id int, turn long, role string, text string, key string")
    repaired = repair_conversations(rows)
    turns = {}
    for r in repaired.collect():
        if r["role"] is not None:
            turns.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    found = {r["conv_id"]: r for r in repair_summaries(repaired).collect()}
    assert {k: (r["gaps"], r["blank"], r["duplicate"], r["truncated"], r["illegal"], r["cost"], r["audit"]) for k, r in found.items()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (3, 1, 1, 1, 2, 11, "IKDDD"), 3: (0, 0, 0, 2, 1, 6, "DD"),
        None: (0, 1, 0, 0, 0, 3, "D"), 4: (0, 0, 0, 1, 1, 3, "KR")}
    for key, row in found.items():
        assert row["repaired_sha256"] == hashlib.sha256("\n".join(turns.get(key, [])).encode()).hexdigest()
        assert [t[0] for t in turns.get(key, [])] in ([], ["u", "a"], ["s", "u", "a"])


def test_empty_table(spark):
    rows = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_summaries(repair_conversations(rows)).count() == 0
