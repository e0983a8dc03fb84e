"""Conversations repaired at least cost: an optional system turn, then user and assistant in turn.

Every row is one symbol: the first letter of its role and what is wrong with it. Keeping a row
is free. Giving it another role, deleting it and inserting an empty turn cost something, and
so does keeping a cut-off text. How far a repair has come is one of four states, so a symbol is
a small table of costs from state to state, and a run of equal symbols is a power of that table
under minimum and addition. The powers are cached, so long runs cost little. The best repair is
found from the last run back to the first, then spelled out from the first row on.

Rows of one conversation pass through a task as a stream. Only their symbols and edits are kept,
not their texts, so a conversation may be far larger than a task's memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Costs of a new role, of a deletion, of an inserted turn, and of a cut-off text that stays.
REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1

START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a turn that an insertion or a new role may bring, from each state.
NEXT = (USER, USER, ASSISTANT, USER)
STATES = range(4)
#: The cost of completing the conversation from each state once all rows are used.
FINISH = (0, 2 * INSERT, INSERT, 0)
ROLE = {USER: "user", ASSISTANT: "assistant"}
NEVER = 1 << 60

#: A symbol is 3 times the place of the role's first letter here, plus the fault.
LETTERS = ("s", "u", "a", "", "other")
FINE, TRUNCATED, REMOVED = range(3)
Vector = tuple[int, ...]
Table = tuple[Vector, ...]


def kept(letter: str, state: int) -> int | None:
    """The state after a row that keeps its role; None where the role is out of place."""
    if letter == "":
        return state
    fits = {"s": (START,), "u": (START, SYSTEM, ASSISTANT), "a": (USER,)}
    return {"s": SYSTEM, "u": USER, "a": ASSISTANT}[letter] if state in fits.get(letter, ()) else None


def uses(symbol: int, state: int) -> list[tuple[str, int, int]]:
    """What may happen to a row: (initial of the edit, its cost, next state), in ASCII order."""
    letter, fault = LETTERS[symbol // 3], symbol % 3
    found = [("D", DELETE, state)]
    if fault != REMOVED:
        extra = CUT_OFF if fault == TRUNCATED else 0
        if (after := kept(letter, state)) is not None:
            found.append(("K", extra, after))
        found.append(("R", REROLE + extra, NEXT[state]))
    return found


@lru_cache(maxsize=None)
def power(symbol: int, doublings: int) -> Table:
    """Least costs from state to state over 2 ** ``doublings`` rows of one symbol, insertions included."""
    if doublings:
        half = power(symbol, doublings - 1)
        return tuple(tuple(min(half[a][b] + half[b][c] for b in STATES) for c in STATES) for a in STATES)
    costs = [[NEVER] * len(STATES) for _ in STATES]
    for first in STATES:
        state, inserted = first, 0
        for _ in range(3):
            for _, cost, after in uses(symbol, state):
                costs[first][after] = min(costs[first][after], inserted + cost)
            state, inserted = NEXT[state], inserted + INSERT
    return tuple(map(tuple, costs))


@lru_cache(maxsize=1 << 16)
def before(symbol: int, rows: int, after: Vector) -> tuple[int, Vector]:
    """Least costs to the end before a run, given those after it, as (common part, rest by state)."""
    for bit in range(rows.bit_length()):
        if rows >> bit & 1:
            table = power(symbol, bit)
            after = tuple(min(table[a][b] + after[b] for b in STATES) for a in STATES)
    return min(after), tuple(v - min(after) for v in after)


@lru_cache(maxsize=1 << 16)
def choice(symbol: int, state: int, after: Vector) -> tuple[str, int]:
    """The edits up to and including one row, ASCII-least among the cheapest, and the next state."""
    common, rest = before(symbol, 1, after)
    for edit, cost, then in sorted([*uses(symbol, state), ("I", INSERT, NEXT[state])]):
        if edit == "I" and INSERT + rest[then] == rest[state]:
            later, then = choice(symbol, then, after)
            return edit + later, then
        if edit != "I" and cost + after[then] == common + rest[state]:
            return edit, then
    raise AssertionError("no edit has the least cost")


def repairs(symbols: Iterable[int]) -> tuple[int, str]:
    """The least cost of repairing a conversation and the initials of the edits."""
    runs = [(symbol, sum(1 for _ in run)) for symbol, run in groupby(symbols)]
    after: Vector = FINISH
    cost, ends = 0, []
    for symbol, rows in reversed(runs):
        ends.append(after)
        common, after = before(symbol, rows, after)
        cost += common
    cost += after[START]
    state, audit = START, []
    for symbol, rows in runs:
        rests = [ends.pop()]
        for _ in range(rows - 1):
            rests.append(before(symbol, 1, rests[-1])[1])
        while rests:
            edits, state = choice(symbol, state, rests.pop())
            audit.append(edits)
    return cost, "".join(audit) + "I" * (FINISH[state] // INSERT)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def summary(rows: Iterable[tuple]) -> tuple:
    """Counts, cost and audit of one conversation from (turn, initial, fault) of its rows in order."""
    symbols, faults, illegal, previous = bytearray(), dict.fromkeys(COUNTS, 0), 0, None
    first = last = None
    turns = 0
    for turn, initial, fault in rows:
        if turn is not None and turn != last:
            first, last, turns = turn if first is None else first, turn, turns + 1
        illegal += previous is not None and previous + initial not in ("su", "ua", "au")
        previous = initial
        if fault:
            faults[fault] += 1
        letter = LETTERS.index(initial) if initial in LETTERS else len(LETTERS) - 1
        symbols.append(3 * letter + (FINE if not fault else TRUNCATED if fault == "truncated" else REMOVED))
    cost, audit = repairs(symbols)
    gaps = last - first + 1 - turns if turns else 0
    return gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, audit


def digest(audit: str, rows: Iterable[tuple[str, str]]) -> str:
    """SHA-256 of the repaired conversation: ``role:text`` of each turn, newline-joined."""
    found, edits, state, lines = hashlib.sha256(), iter(audit), START, 0

    def add(role: str, text: str) -> None:
        nonlocal lines
        found.update(f"{chr(10) if lines else ''}{role}:{text}".encode())
        lines += 1

    def insert(edit: str | None) -> str | None:
        nonlocal state
        while edit == "I":
            state = NEXT[state]
            add(ROLE[state], "")
            edit = next(edits, None)
        return edit

    for role, text in rows:
        edit = insert(next(edits))
        if edit == "K":
            add(role, text)
            state = kept(role[:1], state)
        elif edit == "R":
            state = NEXT[state]
            add(ROLE[state], text)
    insert(next(edits, None))
    return found.hexdigest()


def _fault(seen: Column) -> Column:
    text = F.rtrim("text", F.lit(WHITE_SPACE))
    return (F.when(text == "", "blank").when(seen > 1, "duplicate")
            .when(~F.right(text, F.lit(1)).isin(".", "!", "?"), "truncated"))


def repair(turns: DataFrame) -> DataFrame:
    """Faults, least-cost edits and the digest of the repaired text of every conversation.

    ``turns`` has ``conv_id`` of any type, ``turn``, ``role`` and ``text``; other columns are left
    out. Rows go by turn, null turns first, then by role and text. A null role or text is one
    space. A row's first fault counts: blank, duplicate (role and text seen earlier in the
    conversation), truncated (no full stop, exclamation or question mark at its end). Blank and
    duplicate rows are always deleted. Null ids form one conversation. No rows give no result.
    """
    key, key_type = F.col("conv_id"), turns.schema["conv_id"].dataType.simpleString()
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text")).withColumn("print", F.sha2("text", 256))
    order = [key, F.col("turn").asc_nulls_first(), "role", "print"]
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "print").orderBy(F.col("turn").asc_nulls_first()))
    # The text itself isn't needed to find the edits; it follows in the second pass.
    faults = (rows.withColumn("ended", F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))).drop("text")
              .withColumnRenamed("ended", "text").repartition("conv_id").withColumn("seen", seen)
              .withColumn("fault", _fault(F.col("seen"))).sortWithinPartitions(*order, "seen")
              .select("conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), "fault"))

    results = ", ".join(f"{name} long" for name in COUNTS) + ", audit string"

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            for conversation, group in groupby(_rows(held), itemgetter(0)):
                yield conversation, *summary(row[1:] for row in group)

        if (first := next(batches, None)) is not None:
            held = _with(first, batches)
            yield from _batches(found(), pa.schema([
                ("conv_id", first.schema.field(0).type), *((name, pa.int64()) for name in COUNTS), ("audit", pa.string())]))

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            for conversation, group in groupby(_rows(held), itemgetter(0)):
                result = next(group)[3:]
                yield conversation, *result, digest(result[-1], (row[1:3] for row in group))

        if (first := next(batches, None)) is not None:
            held = _with(first, batches)
            yield from _batches(found(), pa.schema([
                ("conv_id", first.schema.field(0).type), *((name, pa.int64()) for name in COUNTS), ("audit", pa.string()),
                ("repaired_sha256", pa.string())]))

    audits = faults.mapInArrow(summarise, f"conv_id {key_type}, {results}")
    # Each conversation's audit comes first, then its rows in the same order as before.
    mixed = (audits.withColumn("is_row", F.lit(0)).unionByName(rows.withColumn("is_row", F.lit(1)), allowMissingColumns=True)
             .repartition("conv_id").sortWithinPartitions("conv_id", "is_row", *order[1:]))
    return mixed.select("conv_id", "role", "text", *COUNTS, "audit").mapInArrow(
        digested, f"conv_id {key_type}, {results}, repaired_sha256 string")


def _with(first: pa.RecordBatch, others: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield first
    yield from others


#: What ``repair`` says of a conversation without rows.
NO_ROWS = dict.fromkeys(COUNTS, 0) | {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
