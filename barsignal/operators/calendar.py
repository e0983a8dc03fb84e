"""Trading days of exchanges, learnt from the bars, and the days a series lacks.

All windows run over the days of one exchange or one symbol. Their number is bounded by the
calendar, however many bars a day has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsignal.operators.bars import normalise_symbol


def symbol_days(bars: DataFrame, clean: DataFrame, instruments: DataFrame) -> DataFrame:
    """Days on which a listed symbol has bars, from its first to its last clean day.

    ``kept`` tells whether a clean bar is among them.
    """
    delivered = bars.select(normalise_symbol(F.col("symbol")).alias("symbol"), "trade_date").distinct()
    kept = clean.select("symbol", "trade_date").distinct()
    spans = kept.groupBy("symbol").agg(F.min("trade_date").alias("first_day"), F.max("trade_date").alias("last_day"))
    listed = instruments.filter("exchange is not null").select("symbol", "exchange")
    return (delivered.join(kept.withColumn("kept", F.lit(True)), ["symbol", "trade_date"], "left")
            .join(spans, "symbol").join(listed, "symbol").filter("trade_date between first_day and last_day")
            .withColumn("kept", F.coalesce("kept", F.lit(False))))


def trading_days(days: DataFrame) -> DataFrame:
    """Per exchange and day: whether it was a trading day, and how many there were up to it.

    On a trading day at least half of the exchange's symbols between their first and last clean
    day have bars.
    """
    spans = days.select("exchange", "symbol", "first_day", "last_day").distinct()
    changes = spans.select("exchange", F.inline(F.array(
        F.struct(F.col("first_day").alias("trade_date"), F.lit(1).alias("opened")),
        F.struct(F.date_add("last_day", 1).alias("trade_date"), F.lit(-1).alias("opened")))))
    counted = (days.select("exchange", "trade_date", F.lit(0).alias("opened"), F.lit(1).alias("traded"))
               .unionByName(changes.withColumn("traded", F.lit(0)))
               .groupBy("exchange", "trade_date").agg(F.sum("opened").alias("opened"), F.sum("traded").alias("traded")))
    so_far = Window.partitionBy("exchange").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    trading = (F.col("traded") > 0) & (2 * F.col("traded") >= F.sum("opened").over(so_far))
    return (counted.withColumn("trading", trading.cast("int")).withColumn("number", F.sum("trading").over(so_far))
            .select("exchange", "trade_date", "trading", "number"))


def series_gaps(days: DataFrame) -> DataFrame:
    """Neighbouring clean days of a symbol with trading days of its exchange between them.

    ``days`` comes from ``symbol_days`` and should be a written table. ``rejected_days`` counts
    the missing days on which the symbol had bars, but no clean one.
    """
    series = Window.partitionBy("symbol").orderBy("trade_date")
    rejected = F.when(F.col("kept"), 0).otherwise(F.col("trading"))
    numbered = (days.join(trading_days(days), ["exchange", "trade_date"])
                .withColumn("rejected", F.sum(rejected).over(series.rowsBetween(Window.unboundedPreceding, 0))))
    following = F.lead(F.struct("trade_date", (F.col("number") - F.col("trading")).alias("before"), "rejected")).over(series)
    return (numbered.filter("kept").withColumn("next", following)
            .select("symbol", F.col("trade_date").alias("last_before"), F.col("next.trade_date").alias("first_after"),
                    (F.col("next.before") - F.col("number")).alias("missing_days"),
                    (F.col("next.rejected") - F.col("rejected")).alias("rejected_days"))
            .filter("missing_days > 0"))
