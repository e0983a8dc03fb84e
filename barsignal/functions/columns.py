"""Column expressions shared by the operators.

All of them stay inside Spark's JVM expression engine: no Python UDF runs in
any hot path of the library.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(name: str) -> Column:
    """A column reference that tolerates names starting with a digit."""
    return F.col(f"`{name}`")


def is_missing(c: Column) -> Column:
    """True when a numeric value is NULL or NaN."""
    return c.isNull() | F.isnan(c)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double; NULL for a NULL input or a zero divisor, never an error."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def relative_change(current: Column, previous: Column) -> Column:
    """(current - previous) / previous, NULL where previous is NULL or 0."""
    return safe_ratio(current.cast("double") - previous.cast("double"), previous)


def positive_part(d: Column) -> Column:
    """d if d > 0, else 0; NULL stays NULL."""
    return F.when(d.isNull(), F.lit(None).cast("double")).when(d > 0, d).otherwise(F.lit(0.0))


def negative_part(d: Column) -> Column:
    """d if d < 0, else 0 (so never positive); NULL stays NULL."""
    return F.when(d.isNull(), F.lit(None).cast("double")).when(d < 0, d).otherwise(F.lit(0.0))


def rsi_from_means(mean_gain: Column, mean_loss: Column) -> Column:
    """100 - 100 / (1 + |G / L|); NULL when L is 0 or NULL."""
    rs = F.abs(safe_ratio(mean_gain, mean_loss))
    return F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + rs)


def direction(forward: Column) -> Column:
    """1 (buy) if the forward return is above 0, 0 (sell) otherwise, NULL if unknown."""
    return (F.when(is_missing(forward), F.lit(None).cast("int"))
            .when(forward > 0, F.lit(1)).otherwise(F.lit(0)).cast("int"))


def dot(values: Sequence[Column], weights: Sequence[float]) -> Column:
    """Unrolled dot product of columns with literal weights."""
    terms = [v * F.lit(float(w)) for v, w in zip(values, weights)]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def array_items(arr: Column, dim: int) -> list[Column]:
    return [arr.getItem(i) for i in range(dim)]


def sigmoid(z: Column) -> Column:
    """1 / (1 + e^-z) without overflow for any finite z."""
    ez = F.exp(-F.abs(z))
    return F.when(z >= 0, F.lit(1.0) / (F.lit(1.0) + ez)).otherwise(ez / (F.lit(1.0) + ez))


def log_loss(z: Column, y: Column) -> Column:
    """-y ln p - (1-y) ln(1-p) for p = sigmoid(z), finite for any finite z."""
    return F.greatest(z, F.lit(0.0)) - y.cast("double") * z + F.log1p(F.exp(-F.abs(z)))


def row_mean(values: Sequence[Column]) -> Column:
    """Mean of one row's values."""
    return sum(values[1:], values[0]) / F.lit(float(len(values)))


def row_std(values: Sequence[Column], mean: Column) -> Column:
    """Population standard deviation of one row's values around ``mean``.

    Exactly 0 for equal values, whose mean may be rounded away from them.
    """
    if len(values) == 1:
        return F.when(values[0].isNotNull(), F.lit(0.0))
    sq = [(v - mean) * (v - mean) for v in values]
    spread = F.sqrt(sum(sq[1:], sq[0]) / F.lit(float(len(values))))
    return F.when((F.greatest(*values) == F.least(*values)) & spread.isNotNull(), F.lit(0.0)).otherwise(spread)


def scaled_array(values: Sequence[Column], mean: Column, sd: Column) -> Column:
    """[(v - mean) / sd] as array<double>; NULL when sd is 0 or a value is missing."""
    bad = sd.isNull() | F.isnan(sd) | (sd == 0)
    for v in values:
        bad = bad | is_missing(v)
    scaled = F.array(*[safe_ratio(v - mean, sd) for v in values])
    return F.when(bad, F.lit(None)).otherwise(scaled)
