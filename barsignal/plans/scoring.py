"""Scoring examples and feature rows with logistic models.

A model is a handful of numbers, so it enters the plan as literals: scoring is
a projection inside whole-stage code generation, with no join and no Python.
Stored models are scored together in one scan of the rows: every valid model
adds one score to an array that is exploded into output rows, so the rows are
never joined to the models table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsignal.functions.columns import array_items, col, dot, is_missing, row_mean, row_std, sigmoid
from barsignal.schemas import FEATURE_COLUMNS


def margin(features: Column, weights: Sequence[float], bias: float | None) -> Column:
    z = dot(array_items(features, len(weights)), weights)
    return z + F.lit(float(bias or 0.0))


def predict_probability(examples: DataFrame, weights: Sequence[float], bias: float | None,
                        features: str = "features") -> DataFrame:
    """Add ``probability`` = 1 / (1 + e^-(w.x + b)), computed without overflow."""
    return examples.withColumn("probability", sigmoid(margin(F.col(features), weights, bias)))


def predict_label(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add ``prediction``: 1 when probability is strictly above the threshold."""
    return scored.withColumn("prediction",
                             (F.col("probability") > F.lit(float(threshold))).cast("int"))


def model_problems(model: dict, available: Sequence[str] = FEATURE_COLUMNS) -> str | None:
    """Why a stored model cannot be used, or None if it is valid."""
    feats, weights = model.get("features"), model.get("weights")
    if feats is None or weights is None:
        return "missing features or weights"
    if len(feats) != len(weights):
        return "weights and features differ in length"
    unknown = [f for f in feats if f not in available]
    if unknown:
        return f"unknown features: {', '.join(unknown)}"
    if any(w is None for w in weights):
        return "null weight"
    if model.get("scaling") not in ("row_zscore", "none"):
        return f"unknown scaling {model.get('scaling')!r}"
    if model.get("threshold") is None:
        return "missing threshold"
    return None


def split_models(models: DataFrame) -> tuple[list[dict], DataFrame]:
    """Valid models as dicts, and a report of rejected ones with the reason.

    The models table holds a fixed set of stored models (a few numbers each),
    which is what lets them enter scoring plans as literals.
    """
    rows = [r.asDict() for r in models.collect()]
    valid, rejected = [], []
    for m in rows:
        why = model_problems(m)
        if why is None:
            valid.append(m)
        else:
            rejected.append((m["model_id"], why))
    spark = models.sparkSession
    report = spark.createDataFrame(rejected, "model_id bigint, reason string")
    return valid, report


def _model_margin(model: dict, spread: dict[tuple, tuple[Column, Column]]) -> Column:
    """w.x + bias of one model, with x row-scaled when the model asks for it."""
    feats = tuple(model["features"])
    values = [col(c) for c in feats]
    if model["scaling"] == "row_zscore":
        mu, sd = spread[feats]
        values = [F.try_divide(v - mu, sd) for v in values]
    weights = [float(w) for w in model["weights"]]
    return dot(values, weights) + F.lit(float(model["bias"] or 0.0))


def _model_usable(model: dict, spread: dict[tuple, tuple[Column, Column]]) -> Column:
    """A row-scaled model can't score a row whose features have zero spread."""
    if model["scaling"] != "row_zscore":
        return F.lit(True)
    _, sd = spread[tuple(model["features"])]
    return (sd > 0) & ~is_missing(sd)


def _with_spread(rows: DataFrame, models: Sequence[dict], keys: Sequence[str]) -> tuple[DataFrame, dict[tuple, tuple[Column, Column]]]:
    """The rows' model inputs with mean and deviation per distinct list of scaled features."""
    lists = sorted({tuple(m["features"]) for m in models if m["scaling"] == "row_zscore"})
    needed = sorted({c for m in models for c in m["features"]} - set(keys))
    df = rows.select(*[col(c) for c in [*keys, *needed]])
    spread: dict[tuple, tuple[Column, Column]] = {}
    for i, feats in enumerate(lists):
        vs = [col(c) for c in feats]
        df = df.withColumn(f"_mu{i}", row_mean(vs))
        df = df.withColumn(f"_sd{i}", row_std(vs, F.col(f"_mu{i}")))
        spread[feats] = (F.col(f"_mu{i}"), F.col(f"_sd{i}"))
    return df, spread


def model_margins(rows: DataFrame, models: Sequence[dict], keys: Sequence[str]) -> DataFrame:
    """Add each model's w.x + bias as columns ``_z0``, ``_z1``, ... to the columns ``keys``."""
    df, spread = _with_spread(rows, models, keys)
    return df.select(*[col(c) for c in keys], *[_model_margin(m, spread).alias(f"_z{j}") for j, m in enumerate(models)])


def stored_model_scores(scorable: DataFrame, models: Sequence[dict],
                        keys: Sequence[str] = ("symbol", "bar_time"), with_score: bool = False) -> DataFrame:
    """Every valid model applied to every scorable row, in one scan of the rows.

    Computed in stages so every expression is evaluated once per row: the row
    mean and deviation per distinct feature list, then each model's margin,
    then its probability. Each model then adds one struct to an array, which is
    exploded into output rows. ``keys`` are the columns to keep; ``with_score`` adds
    ``score``, the w.x + bias that the probability is computed from.
    """
    keys = list(keys)
    if not models:
        none = scorable.select(F.lit(0).cast("long").alias("model_id"), *keys, F.lit(0.0).alias("probability"), F.lit(0).alias("prediction"))
        return (none.withColumn("score", F.lit(0.0)) if with_score else none).limit(0)
    df, spread = _with_spread(scorable, models, keys)
    stats = [f"_mu{i}" for i in range(len(spread))] + [f"_sd{i}" for i in range(len(spread))]
    df = df.select(*keys, *stats, *[_model_margin(m, spread).alias(f"_z{j}")
                                    for j, m in enumerate(models)])
    margins = [f"_z{j}" for j in range(len(models))] if with_score else []
    df = df.select(*keys, *stats, *margins, *[sigmoid(F.col(f"_z{j}")).alias(f"_p{j}")
                                              for j in range(len(models))])
    scores = F.array_compact(F.array(*[
        F.when(_model_usable(m, spread), F.struct(
            F.lit(int(m["model_id"])).cast("long").alias("model_id"),
            F.col(f"_p{j}").alias("probability"),
            (F.col(f"_p{j}") > F.lit(float(m["threshold"]))).cast("int").alias("prediction"),
            *[F.col(z).alias("score") for z in margins[j:j + 1]]))
        for j, m in enumerate(models)]))
    out = df.select(*keys, F.explode(scores).alias("_s"))
    return out.select("_s.model_id", *keys, "_s.probability", "_s.prediction", *["_s.score"] * with_score)


def latest_signals(scores: DataFrame) -> DataFrame:
    """For every (model, symbol), the score of the most recent scored bar.

    Partial aggregation means the busiest symbol never gathers its rows in one task.
    The aggregates hold plain numbers, not a struct, so Spark hashes the scores
    instead of sorting them all.
    """
    return scores.groupBy("model_id", "symbol").agg(
        F.max("bar_time").alias("bar_time"), F.max_by("probability", "bar_time").alias("probability"),
        F.max_by("prediction", "bar_time").alias("prediction"))

