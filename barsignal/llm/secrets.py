"""Secrets in texts: credentials written out in known forms, and tokens that look drawn at random.

Known forms are found by pattern. Any other long token is tried by a battery of randomness
tests over the alphabet of its likely encoding: even use of the symbols (chi-squared), runs
of low and high symbols, and correlation between neighbours. A token is a secret if no test
objects to randomness and if, beyond that, ordinary writing is ruled out as its source. How
sure that must be follows from the Benjamini-Hochberg rule, applied to all tokens of similar
length, so that few of the reported tokens are false, whatever their length.

Everything is built from Spark's own functions. Rows stay where they are: only counts are
shuffled, and a table of any skew is searched text by text.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds with a known form, in the order in which equal starts are listed: pattern, the group
#: whose length counts, and its smallest length.
FORMS = {
    "assign": (r"""(?=[pstaPSTA])(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
RANDOM = "random"
KINDS = (*FORMS, RANDOM)
TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+={0,2}"

_DIGITS, _LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
_UPPER = _LOWER.upper()
#: Symbols of each encoding. A token is taken to be in the first that holds all its symbols.
ENCODINGS = {
    "hex": _DIGITS + _LOWER[:6],
    "upper hex": _DIGITS + _UPPER[:6],
    "base32": _UPPER + "234567",
    "lower base36": _DIGITS + _LOWER,
    "upper base36": _DIGITS + _UPPER,
    "base62": _DIGITS + _UPPER + _LOWER,
    "base64": _UPPER + _LOWER + _DIGITS + "+/",
    "base64url": _UPPER + _LOWER + _DIGITS + "-_",
}
#: Most standard deviations that a random token may lie from any test's mean: six tails at 0.1 % together.
RANDOM_DEVIATIONS = 3.6
#: Share of false ones among the reported random tokens, in each range of lengths.
FALSE_DISCOVERIES = 0.01
#: Deviations from writing are counted in steps of this size, up to the largest.
STEP, LARGEST = 0.01, 60.0
_BLOCK = 256

SPAN_TYPE = "array<struct<kind: string, start: long, end: long, plain: boolean>>"


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, b: a + b)


def running_totals(values: Column) -> Column:
    """The sum of all earlier values at each place; in blocks, as one list may be very long."""
    blocks = F.when(F.size(values) > 0, F.transform(
        F.sequence(F.lit(1), F.size(values), F.lit(_BLOCK)), lambda i: F.slice(values, i, _BLOCK))).otherwise(F.array())

    def summed(parts: Column) -> Column:
        return once(F.transform(parts, total), lambda totals: F.flatten(F.transform(parts, lambda part, i: once(
            total(F.slice(totals, F.lit(1), i)),
            lambda before: F.transform(part, lambda _, j: before + total(F.slice(part, F.lit(1), j)))))))

    return once(blocks, summed)


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """All matches of ``pattern`` as (start, end, size of ``group``), from the gaps between them."""
    def placed(gaps: Column, found: Column, groups: Column) -> Column:
        widths = F.zip_with(F.slice(gaps, F.lit(1), F.size(found)), found, lambda gap, match: F.length(gap) + F.length(match))
        return once(F.transform(widths, lambda w: w.cast("long")), lambda steps: F.zip_with(
            F.zip_with(steps, running_totals(steps), lambda step, before: step + before),
            F.arrays_zip(found.alias("match"), groups.alias("group")),
            lambda end, m: F.struct((end - F.length(m["match"])).alias("start"), end.alias("end"),
                                    F.length(m["group"]).alias("size"), m["match"].alias("match"))))

    wanted = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    groups = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    return F.when(text.rlike(pattern), once(
        F.struct(F.split(text, pattern, -1).alias("gaps"), wanted.alias("found"), groups.alias("groups")),
        lambda m: placed(m["gaps"], m["found"], m["groups"])))


def _spans(found: Column, kind: str, plain: bool) -> Column:
    spans = F.transform(found, lambda m: F.struct(
        F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), F.lit(plain).alias("plain")))
    return F.coalesce(spans, F.array().cast(SPAN_TYPE))


def plain_spans(text: Column) -> Column:
    """Secrets in a known form: per kind leftmost and non-overlapping."""
    return F.concat(*(
        _spans(F.filter(matches(text, pattern, group), lambda m: m["size"] >= least), kind, True)
        for kind, (pattern, group, least) in FORMS.items()))


def symbol_counts(texts: DataFrame) -> dict[str, int]:
    """How often each symbol of the encodings occurs in all texts, plus one."""
    counted = texts.select(F.explode(F.split("text", "")).alias("symbol")).groupBy("symbol").agg(F.count(F.lit(1)).alias("n"))
    counts = dict.fromkeys({s for symbols in ENCODINGS.values() for s in symbols}, 1)
    for symbol, n in counted.collect():  # bounded by the number of Unicode characters
        if symbol in counts:
            counts[symbol] += n
    return counts


def _pair_deviation(pairs: Column, n: Column, second: Column | float, third: Column | float) -> Column:
    """Standard deviations by which the equal pairs of ``n`` symbols exceed those expected.

    ``second`` and ``third`` are the sums of squares and cubes of the symbols' probabilities.
    For even probabilities this is the chi-squared test of uniformity.
    """
    both = n * (n - 1) / 2
    variance = both * (second - second * second) + n * (n - 1) * (n - 2) * (third - second * second)
    return (pairs - both * second) / F.sqrt(variance)


def _order_deviations(places: Column, n: Column, symbols: Column) -> Column:
    """The larger deviation of the runs test and the serial correlation of symbols."""
    middle = (symbols + 1) / 2

    def tested(pairs: Column) -> Column:
        high = F.aggregate(places, F.lit(0.0), lambda a, p: a + F.when(p > middle, 1.0).otherwise(0.0))
        runs = F.aggregate(pairs, F.lit(1.0), lambda a, p: a + F.when((p["a"] > middle) != (p["b"] > middle), 1.0).otherwise(0.0))
        mean = F.aggregate(places, F.lit(0.0), lambda a, p: a + p) / n
        return once(F.struct(high.alias("high"), runs.alias("runs"), mean.alias("mean")), lambda s: F.greatest(
            once(2 * s["high"] * (n - s["high"]), lambda mixed: F.when(mixed <= n, LARGEST).otherwise(
                F.abs(s["runs"] - 1 - mixed / n) / F.sqrt(mixed * (mixed - n) / (n * n * (n - 1))))),
            once(F.aggregate(places, F.lit(0.0), lambda a, p: a + (p - s["mean"]) * (p - s["mean"])), lambda spread: F.when(
                spread <= 0, LARGEST).otherwise(F.abs(F.sqrt(n) * (1 / n + F.aggregate(
                    pairs, F.lit(0.0), lambda a, p: a + (p["a"] - s["mean"]) * (p["b"] - s["mean"])) / spread))))))

    return once(F.zip_with(F.slice(places, F.lit(1), n.cast("int") - 1), F.slice(places, F.lit(2), n.cast("int") - 1),
                           lambda a, b: F.struct(a.alias("a"), b.alias("b"))), tested)


def battery(token: Column, counts: dict[str, int]) -> Column:
    """How a token stands to randomness and to writing: ``band`` of its length and ``step``.

    ``step`` counts how far its symbols are from the uneven use in writing. It is 0 for tokens
    that fail a test of randomness or are numbers.
    """
    rows = []
    for symbols in ENCODINGS.values():
        # Writing in capitals alone uses letters as other writing does.
        uses = [counts[s if any(c.islower() for c in symbols) else s.lower()] for s in symbols]
        sums = [math.fsum((n / sum(uses)) ** k for n in uses) for k in (2, 3)]
        rows.append(F.struct(F.lit(symbols).alias("symbols"), F.lit(float(len(symbols))).alias("size"),
                             F.lit(sums[0]).alias("second"), F.lit(sums[1]).alias("third")))
    body = F.rtrim(token, F.lit("="))
    encoding = F.coalesce(
        F.when(body.rlike("^[0-9]*$"), F.lit(None)),
        *(F.when(F.translate(body, s, "") == "", row) for s, row in zip(ENCODINGS.values(), rows)))

    def tested(t: Column) -> Column:
        n, code = F.length(t["body"]).cast("double"), t["code"]
        squares = F.aggregate(F.array_distinct(F.split(t["body"], "")), F.lit(0.0), lambda a, s: a + F.pow(
            F.length(t["body"]) - F.length(F.replace(t["body"], s, F.lit(""))), F.lit(2)))
        pairs = (squares - n) / 2
        uneven = F.abs(_pair_deviation(pairs, n, 1 / code["size"], 1 / (code["size"] * code["size"])))
        places = F.transform(F.filter(F.split(t["body"], ""), lambda s: s != ""),
                             lambda s: F.instr(code["symbols"], s).cast("double"))
        random = (uneven <= RANDOM_DEVIATIONS) & once(
            places, lambda p: _order_deviations(p, n, code["size"]) <= RANDOM_DEVIATIONS)
        unlike = -_pair_deviation(pairs, n, code["second"], code["third"])
        return F.struct(F.floor(F.log2(n)).cast("int").alias("band"), F.when(
            code.isNotNull() & random, F.floor(F.least(F.greatest(unlike, F.lit(0.0)), F.lit(LARGEST)) / STEP))
            .otherwise(0).cast("int").alias("step"))

    return once(F.struct(body.alias("body"), encoding.alias("code")), tested)


def least_steps(counted: list[tuple[int, int, int]]) -> dict[int, int]:
    """For each band of lengths, the smallest step that keeps false discoveries rare.

    ``counted`` has (band, step, tokens). The Benjamini-Hochberg rule admits a step if its
    chance under ordinary writing is at most the wanted share of the tokens that reach it.
    """
    found = {}
    for band in {b for b, _, _ in counted}:
        steps = sorted(((step, n) for b, step, n in counted if b == band), reverse=True)
        tokens, reached = sum(n for _, n in steps), 0
        for step, n in steps:
            reached += n
            if step and math.erfc(step * STEP / math.sqrt(2)) / 2 <= FALSE_DISCOVERIES * reached / tokens:
                found[band] = step
    return found


def find(docs: DataFrame) -> DataFrame:
    """The documents with ``spans``: all secrets by start and kind; positions count code points, end exclusive.

    Spans in a known form are ``plain``. A random token is added unless it lies within one of
    these. Null and empty texts have no spans, repeated rows the same ones each, and an empty
    table gives an empty one. A column already named ``spans`` is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    counts = symbol_counts(docs.select("text"))
    tried = docs.select(F.explode(F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0))).alias("token"))
    counted = (tried.select(battery(F.col("token"), counts).alias("t")).groupBy("t.band", "t.step")
               .agg(F.count(F.lit(1)).alias("n")))
    least = least_steps([tuple(r) for r in counted.collect()])  # bounded by the bands and steps
    wanted = F.array(*(F.lit(least.get(band)).cast("int") for band in range(32)))

    random = F.filter(matches(text, TOKEN), lambda m: once(
        battery(m["match"], counts), lambda t: t["step"] >= F.get(wanted, t["band"])))
    order = F.array(*map(F.lit, KINDS))

    def joined(s: Column) -> Column:
        added = F.filter(s["random"], lambda r: ~F.exists(
            s["plain"], lambda p: (p["start"] <= r["start"]) & (r["end"] <= p["end"])))
        return F.transform(F.array_sort(F.transform(F.concat(s["plain"], added), lambda x: F.struct(
            x["start"].alias("start"), F.array_position(order, x["kind"]).alias("rank"), x.alias("span")))), lambda x: x["span"])

    return docs.withColumn("spans", once(F.struct(
        plain_spans(text).alias("plain"), _spans(random, RANDOM, False).alias("random")), joined))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
