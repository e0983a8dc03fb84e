"""Repaired conversations against a search through all edits. The chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from barsignal.llm import conversations as C

TURNS = "conv_id long, turn long, role string, text string, cost string"
LEGAL = re.compile(r"(s?(ua)+)?")


def judged(rows: list[tuple]) -> list[tuple[str, str, str | None]]:
    """(role, text, first fault) of the rows in order."""
    found, seen = [], set()
    for role, text in rows:
        solid = text.rstrip(C.WHITE_SPACE)
        fault = "blank" if not solid else "duplicate" if (role, text) in seen else None if solid[-1] in ".!?" else "truncated"
        seen.add((role, text))
        found.append((role, text, fault))
    return found


def all_edits(rows: list[tuple[str, str, str | None]]) -> tuple[int, str, str]:
    """Cheapest edits in uniform-cost order; among equal costs the ASCII-least audit comes first."""
    waiting = [(0, "", 0, ())]
    while True:
        cost, audit, i, out = heapq.heappop(waiting)
        initials = "".join(role[:1] for role, _ in out)
        if i == len(rows) and LEGAL.fullmatch(initials):
            return cost, audit, "\n".join(f"{r}:{t}" for r, t in out)
        if not any(LEGAL.fullmatch(initials + rest) for rest in ("", "a", "ua", "uaua")):
            continue
        for new in ("user", "assistant"):
            heapq.heappush(waiting, (cost + 2, audit + "I", i, (*out, (new, ""))))
        if i < len(rows):
            role, text, fault = rows[i]
            heapq.heappush(waiting, (cost + 3, audit + "D", i + 1, out))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                heapq.heappush(waiting, (cost + extra, audit + "K", i + 1, (*out, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(waiting, (cost + extra + 2, audit + "R", i + 1, (*out, (new, text))))


def test_repairs_equal_a_search_through_all_edits(spark):
    rnd = random.Random(2)
    roles, texts = ["user", "user", "assistant", "assistant", "system", "tool", " "], ["Hello.", "How so?", "and then", " \n", "Fine!", "", "Right. \t"]
    talks = {i: [(rnd.choice(roles), rnd.choice(texts) if rnd.random() < 0.6 else f"Turn {k} ends." )
                 for k in range(rnd.randrange(1, 7))] for i in range(150)}
    rows = [(i, 2 * k, role, text, "clash") for i, talk in talks.items() for k, (role, text) in enumerate(talk)]
    rnd.shuffle(rows)
    found = {r["conv_id"]: r for r in C.repair(spark.createDataFrame(rows, TURNS)).collect()}
    assert found.keys() == talks.keys()
    for i, talk in talks.items():
        known, row = judged(talk), found[i]
        cost, audit, text = all_edits(known)
        assert (row["cost"], row["audit"]) == (cost, audit), talk
        assert row["repaired_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        assert [row[f] for f in ("blank", "duplicate", "truncated")] == [sum(x[2] == f for x in known) for f in ("blank", "duplicate", "truncated")]
        assert row["illegal"] == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(talk, talk[1:]))
        assert row["gaps"] == len(talk) - 1


def test_long_runs_equal_single_steps():
    rnd = random.Random(5)
    for _ in range(200):
        symbol, rows, after = rnd.randrange(15), rnd.randrange(1, 300), tuple(rnd.randrange(6) for _ in range(4))
        common, rest = C.before(symbol, rows, after)
        total = 0
        for _ in range(rows):
            more, after = C.before(symbol, 1, after)
            total += more
        assert (common, rest) == (total, after)
    cost, audit = C.repairs([3 * 1] * 200_000)  # one user turn after another, all fine
    assert cost == 200_000 and audit == "KR" * 100_000


def test_odd_rows(spark):
    rows = [(None, 1, "user", "Hi.", ""), (None, 2, "assistant", "Hi.", ""), (1, None, None, None, ""), (1, None, "user", "A?", ""), (1, 4, "assistant", "B.", ""),
            (1, 4, "assistant", "B.", ""), (1, 9, "user", None, "")]
    found = {r["conv_id"]: r.asDict() for r in C.repair(spark.createDataFrame(rows, TURNS)).collect()}
    assert found[None]["audit"] == "KK" and found[None]["cost"] == 0
    assert found[1]["gaps"] == 4 and found[1]["blank"] == 2 and found[1]["duplicate"] == 1 and found[1]["audit"] == "DKKDD"
    assert found[1]["repaired_sha256"] == hashlib.sha256(b"user:A?\nassistant:B.").hexdigest()
    assert C.repair(spark.createDataFrame([], TURNS)).count() == 0
