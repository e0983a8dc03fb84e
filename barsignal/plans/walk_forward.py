"""Models trained anew before every calendar year, and how each did in its year.

A model may learn only from labels known before its year begins, so the models' train rows
are growing parts of the same examples. All models are trained in the same passes: an example
adds to the gradient of every later year's model.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsignal.operators import dataset as D
from barsignal.operators.series import DEFAULT_BLOCK_ROWS, halo_blocks
from barsignal.plans import logistic as L
from barsignal.plans import metrics as M
from barsignal.plans.example_blocks import ExampleBlocks
from barsignal.plans.signals import score_by_key
from barsignal.schemas import DEFAULT_FEATURES, HORIZON_ROWS, LABEL
from barsignal.workspace import Workspace

DAY_MICROS = 86_400_000_000


def utc_year(ts: Column) -> Column:
    """The calendar year in UTC, whatever the session's time zone."""
    return F.year(F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(DAY_MICROS)).cast("int")))


def with_label_time(features: DataFrame, horizon: int = HORIZON_ROWS,
                    block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add ``label_time``: the start of the bar that settles the row's label."""
    blocks = halo_blocks(features, "position", block_rows, before=0, after=horizon)
    order = Window.partitionBy("symbol", "_block").orderBy("position")
    return (blocks.withColumn("label_time", F.lead("bar_time", horizon).over(order))
            .filter(F.col("_home")).drop("_home", "_block"))


def fit_years(examples: DataFrame, years: list[int], dim: int, config: L.TrainConfig) -> dict[int, L.Descent]:
    """One model for each year, all trained in the same passes over ``examples``.

    A year's model learns from the examples whose ``known_year`` lies before it.
    """
    models = [L.Descent(dim, config) for _ in years]
    pos, neg = (np.full(len(years), 1.0 if c is None else c) for c in (config.pos_weight, config.neg_weight))
    known = [r[0] for r in examples.select("known_year").distinct().collect()]
    later = {k: np.flatnonzero(np.array(years) > k) for k in known if k is not None}
    with ExampleBlocks(examples, dim, "known_year", later) as blocks:
        while not all(done := [m.done for m in models]):
            sums = blocks.sums(np.array([m.weights for m in models]), np.array([m.bias for m in models]), pos, neg, ~np.array(done))
            for model, own in zip(models, sums.tolist()):
                if not model.done:
                    model.step(L.evaluation(own, model.weights, config.l2))
    return dict(zip(years, models))


def evaluate_years(ws: Workspace, features: DataFrame, config: L.TrainConfig = L.DEFAULT_CONFIG,
                   threshold: float = 0.5) -> DataFrame:
    """One row for each year with test rows and earlier train rows: counts and metrics."""
    usable = D.complete_rows(with_label_time(features, block_rows=ws.block_rows))
    scaled = D.with_row_zscore(usable, DEFAULT_FEATURES).filter(F.col("features").isNotNull())
    examples = ws.write("yearly_examples", scaled.select(
        utc_year(F.col("bar_time")).alias("year"), utc_year(F.col("label_time")).alias("known_year"),
        F.col(LABEL).cast("int").alias("label"), "features"))
    known = {r["known_year"]: r["count"] for r in examples.groupBy("known_year").count().collect()}
    tested = [r["year"] for r in examples.select("year").distinct().collect()]
    train_rows = {y: n for y in sorted(tested) if (n := sum(c for k, c in known.items() if k < y))}
    dim = len(DEFAULT_FEATURES)
    models = fit_years(examples, list(train_rows), dim, config)
    table = ws.write("yearly_models", ws.spark.createDataFrame(
        [(year, train_rows[year], m.weights, m.bias) for year, m in models.items()],
        "year int, train_rows bigint, weights array<double>, bias double"))
    scored = score_by_key(examples, table, "year", dim, ["train_rows"])
    scored = scored.withColumn("prediction", (F.col("probability") > F.lit(threshold)).cast("int"))
    return M.grouped_evaluation(scored, ["year", "train_rows"])
