"""Daily bars from bars of any length, and closes adjusted for cash dividends.

Both go through one row per (symbol, trading day), however many bars a day has. Their number
is bounded by the calendar, so windows over a symbol's days stay small at any bar density.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsignal.functions.columns import is_missing
from barsignal.operators.bars import normalise_symbol


def present(value: Column) -> Column:
    """The value, or NULL for NaN."""
    return F.when(~is_missing(value), value)


def daily_bars(clean: DataFrame) -> DataFrame:
    """One bar per (symbol, trade_date): first open, extremes, last close, total volume.

    Missing prices are passed over. ``adj_close`` is that of the day's last bar.
    """
    def at_time(price: str) -> Column:
        return F.when(~is_missing(F.col(price)), F.struct("bar_time", price))

    days = clean.groupBy("symbol", "trade_date").agg(
        F.min(at_time("open")).alias("first"), F.max(present(F.col("high"))).alias("high"),
        F.min(present(F.col("low"))).alias("low"), F.max(at_time("close")).alias("last"),
        F.max(F.struct("bar_time", "adj_close")).alias("end"), F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("bars"))
    return days.select("symbol", "trade_date", F.col("first.open").alias("open"), "high", "low",
                       F.col("last.close").alias("close"), F.col("end.adj_close").alias("adj_close"),
                       "volume", "bars")


def dividend_factors(clean: DataFrame, dividends: DataFrame) -> DataFrame:
    """``factor`` per (symbol, trade_date): what later dividends leave of a close of that day.

    An ex-date takes the day's dividends off the last valid close before it. It has no effect
    without such a close, if the dividends reach it, or if no bar follows.
    """
    paid = (dividends.filter(~is_missing(F.col("amount")) & (F.col("amount") > 0))
            .groupBy(normalise_symbol(F.col("symbol")).alias("symbol"), F.col("ex_date").alias("day"))
            .agg(F.sum("amount").alias("paid")))
    valid = ~is_missing(F.col("close")) & (F.col("close") > 0)
    closes = clean.groupBy("symbol", F.col("trade_date").alias("day")).agg(
        F.max(F.when(valid, F.struct("bar_time", "close"))).alias("last"), F.lit(True).alias("traded"))
    days = closes.join(paid, ["symbol", "day"], "full").withColumn("number", F.unix_date("day"))
    earlier = Window.partitionBy("symbol").orderBy("number").rangeBetween(Window.unboundedPreceding, -1)
    # The later days come first, so that the frames grow instead of being read again for each day.
    from_then = Window.partitionBy("symbol").orderBy(F.desc("number"))
    days = (days.withColumn("before", F.max("last").over(earlier)["close"])
            .withColumn("goes_on", F.max("traded").over(from_then.rangeBetween(Window.unboundedPreceding, 0))))
    counts = F.col("goes_on") & (F.col("paid") < F.col("before"))
    days = days.withColumn("own", F.when(counts, 1 - F.col("paid") / F.col("before")))
    later = F.product("own").over(from_then.rangeBetween(Window.unboundedPreceding, -1))
    return (days.withColumn("factor", F.coalesce(later, F.lit(1.0))).filter("traded")
            .select("symbol", F.col("day").alias("trade_date"), "factor"))


def dividend_adjusted(clean: DataFrame, dividends: DataFrame) -> DataFrame:
    """Every clean bar with the factor of its day and the close times that factor."""
    bars = clean.select("symbol", "bar_time", "trade_date", "close", "adj_close")
    return bars.join(dividend_factors(clean, dividends), ["symbol", "trade_date"]).select(
        "symbol", "bar_time", "close", "adj_close", "factor",
        (present(F.col("close")) * F.col("factor")).alias("derived_adj_close"))
