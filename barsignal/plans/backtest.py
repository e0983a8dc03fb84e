"""What following a stored model's signals would have earned, one holding after another.

A buy is held for the label's horizon, so decisions fall on every fifth row. A series is cut
into blocks of positions. Each block is walked through once and leaves four numbers: its
total growth, its highest and lowest value and its deepest fall, all as if it began at 1.
Those of the blocks combine in order into the same numbers of the whole series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsignal.operators.series import DEFAULT_BLOCK_ROWS, block_of

START = "named_struct('value', 1D, 'high', 1D, 'low', 1D, 'fall', 0D)"


def combined(a: Column, b: Column) -> Column:
    """The state of two stretches, one after the other."""
    return F.struct(
        (a["value"] * b["value"]).alias("value"), F.greatest(a["high"], a["value"] * b["high"]).alias("high"),
        F.least(a["low"], a["value"] * b["low"]).alias("low"),
        F.greatest(a["fall"], b["fall"], 1 - a["value"] * b["low"] / a["high"]).alias("fall"))


def one_step(growth: Column) -> Column:
    """The state of a single holding."""
    return F.struct(growth.alias("value"), F.greatest(growth, F.lit(1.0)).alias("high"), F.least(growth, F.lit(1.0)).alias("low"),
                    F.greatest(1 - growth, F.lit(0.0)).alias("fall"))


def follow_signals(decisions: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Per model and symbol: decisions, buys, wins, final values and the largest drawdown.

    ``decisions``: model_id, symbol, position, prediction and ``forward_return`` of every
    decision, none of them NULL. Holding throughout is what ``hold_value`` shows.
    """
    growth = 1 + F.col("forward_return")
    buy = F.col("prediction") == 1
    steps = F.sort_array(F.collect_list(F.struct("position", F.when(buy, growth).otherwise(1.0).alias("followed"), growth.alias("held"))))
    blocks = (decisions.groupBy("model_id", "symbol", block_of(F.col("position"), block_rows).alias("block")).agg(
        F.count(F.lit(1)).alias("decisions"), F.count_if(buy).alias("buys"),
        F.count_if(buy & (F.col("forward_return") > 0)).alias("wins"), steps.alias("steps"))
        .withColumn("followed", F.aggregate("steps", F.expr(START), lambda s, x: combined(s, one_step(x["followed"]))))
        .withColumn("held", F.aggregate("steps", F.lit(1.0), lambda s, x: s * x["held"])).drop("steps"))
    series = blocks.groupBy("model_id", "symbol").agg(
        *[F.sum(c).alias(c) for c in ("decisions", "buys", "wins")],
        F.sort_array(F.collect_list(F.struct("block", "followed", "held"))).alias("blocks"))
    return (series.withColumn("_all", F.aggregate("blocks", F.expr(START), lambda s, b: combined(s, b["followed"])))
            .select("model_id", "symbol", "decisions", "buys", "wins", F.col("_all.value").alias("strategy_value"),
                    F.aggregate("blocks", F.lit(1.0), lambda s, b: s * b["held"]).alias("hold_value"),
                    F.col("_all.fall").alias("max_drawdown")))
