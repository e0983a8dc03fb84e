"""Secret scans against plain patterns and a plain randomness battery. All credentials here are made up for the test."""

from __future__ import annotations

import random
import re
import string

from barsignal.llm import secrets

PATTERNS = {
    "assign": (re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A), 1, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 32),
}
DOCUMENTS = "doc_id long, text string, spans string"


def plain(text: str) -> list[tuple[int, int, str, int]]:
    return sorted((m.start(), i, kind, m.end()) for i, (kind, (pattern, group, least)) in enumerate(PATTERNS.items())
                  for m in pattern.finditer(text) if len(m[group]) >= least)


def prose(rnd: random.Random, words: int) -> str:
    return " ".join(rnd.choice("the market rose after a quiet morning while traders waited for news".split()) for _ in range(words))


def test_known_forms_equal_the_plain_patterns(spark):
    rnd = random.Random(3)
    parts = ["password", "Api_Key", "token", "=", ":", " ", '"', "AKIA", "ABCDEFGH2345", "deadbeef", "0" * 9, "é", "😀", "-", "x", "\n", "SECRET"]
    texts = ["".join(rnd.choice(parts) for _ in range(rnd.randrange(60))) for _ in range(400)]
    texts += [None, "", "token=secret: abcdefghij", "a" * 100_000, "deadbeef" * 4 + " " + "password: hunter2hunter2 " * 700, "token" + " " * 200_000]
    found = secrets.find(spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], DOCUMENTS)).collect()
    assert len(found) == len(texts)
    for row in found:
        got = [(s["start"], list(PATTERNS).index(s["kind"]), s["kind"], s["end"]) for s in row["spans"] if s["plain"]]
        assert got == plain(row["text"] or "")


def test_random_tokens_are_told_from_writing(spark):
    rnd = random.Random(11)
    texts = {i: prose(rnd, 200) for i in range(300)}
    orderly = ["abcdefghijklmnopqrstuvwxyz0123456789", "0123456789" * 5, "A" * 60, "the-quarterly-report/of-the-trading/department",
               "getTheQuarterlyReportOfTheTradingDepartment", "0000000011111111222222223333333344444444"]
    texts |= {1000 + i: f"see {t} here" for i, t in enumerate(orderly)}
    symbols = (string.ascii_letters + string.digits, string.ascii_uppercase + "234567", "0123456789ABCDEF")
    for i in range(90):
        texts[2000 + i] = "é key " + "".join(rnd.choice(symbols[i % 3]) for _ in range(48)) + " end"
    found = {r["doc_id"]: r["spans"] for r in secrets.find(spark.createDataFrame([(*t, None) for t in texts.items()], DOCUMENTS)).collect()}
    assert not any(found[i] for i in range(300))
    assert not any(s["kind"] == "random" for i in range(len(orderly)) for s in found[1000 + i])
    caught = [[(s["kind"], s["start"], s["end"]) for s in found[2000 + i]] == [("random", 6, 54)] for i in range(90)]
    assert sum(caught) >= 85


def test_the_battery_equals_a_plain_one(spark):
    rnd = random.Random(7)
    tokens = ["".join(rnd.choice(string.ascii_letters + string.digits) for _ in range(n)) for n in range(20, 120)]
    counts = {s: 1 + i for i, s in enumerate(sorted({s for e in secrets.ENCODINGS.values() for s in e}))}
    code = secrets.ENCODINGS["base62"]
    got = spark.createDataFrame([(t,) for t in tokens], "token string").select(
        secrets.battery(secrets.F.col("token"), counts).alias("t"), "token").collect()
    whole = sum(counts[s] for s in code)
    for (band, step), token in got:
        n, at = len(token), [code.index(s) + 1 for s in token]
        pairs = sum(token[i] == token[j] for i in range(n) for j in range(i))

        def deviation(second: float, third: float) -> float:
            both = n * (n - 1) / 2
            return (pairs - both * second) / (both * (second - second ** 2) + n * (n - 1) * (n - 2) * (third - second ** 2)) ** 0.5

        high = [p > 31.5 for p in at]
        ones, runs = sum(high), 1 + sum(a != b for a, b in zip(high, high[1:]))
        mixed = 2 * ones * (n - ones)
        mean = sum(at) / n
        serial = sum((a - mean) * (b - mean) for a, b in zip(at, at[1:])) / sum((a - mean) ** 2 for a in at)
        tests = (deviation(1 / 62, 1 / 62 ** 2), (runs - 1 - mixed / n) / (mixed * (mixed - n) / (n * n * (n - 1))) ** 0.5,
                 n ** 0.5 * (serial + 1 / n))
        unlike = -deviation(*(sum((counts[s] / whole) ** k for s in code) for k in (2, 3)))
        want = int(max(unlike, 0) / secrets.STEP) if max(map(abs, tests)) <= secrets.RANDOM_DEVIATIONS else 0
        assert band == n.bit_length() - 1 and abs(step - want) <= 1


def test_false_discoveries_are_held_by_length():
    assert secrets.least_steps([(5, 0, 1000), (5, 250, 1), (6, 250, 900), (6, 0, 100)]) == {6: 250}
    assert secrets.least_steps([]) == {}


def test_no_documents(spark):
    assert secrets.find(spark.createDataFrame([], DOCUMENTS)).count() == 0
