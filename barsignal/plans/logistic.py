"""Logistic regression by full-batch gradient descent, one Spark job per epoch.

The loss, its gradient and the row count come from a single pass over the
examples, which a fit packs into matrices first (see ``example_blocks``): each task
sums its rows, and only ``dim + 3`` numbers per task and model reach the driver.
The driver holds nothing but the coefficients and the step-size state.

Objective for m rows, class weight c (1 by default), z = w.x + b:

    J     = sum(c * loss(z, y)) / m + l2 * |w|^2 / (2 m)
    dJ/dw = sum(c * (p - y) * x) / m + l2 * w / m
    dJ/db = sum(c * (p - y)) / m

with loss(z, y) = max(z, 0) - y z + log1p(exp(-|z|)), finite for every z.

The bold-driver option adapts the rate: a higher cost than the saved one halves
the rate and restores the saved weights, a lower cost multiplies the rate by
1.05, and four equal costs in a row stop the run.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsignal.plans.example_blocks import ExampleBlocks

RISE_FACTOR = 0.5      # rate multiplier after a cost increase
FALL_FACTOR = 1.05     # rate multiplier after a cost decrease
STOP_TIES = 4          # equal costs in a row that end a bold-driver run
COST_TOLERANCE = 1e-12  # relative tolerance under which two costs are equal
BROADCAST_MODELS = 200_000  # model states up to this count are broadcast to the examples


@dataclass(frozen=True)
class TrainConfig:
    learning_rate: float = 1e-4
    epochs: int = 200
    l2: float = 0.0
    pos_weight: float | None = None
    neg_weight: float | None = None
    bold_driver: bool = False
    init: float = 0.0

    def validate(self) -> None:
        if self.learning_rate is None or not self.learning_rate > 0:
            raise ValueError("learning rate must be above 0")
        if self.epochs is None or self.epochs < 1:
            raise ValueError("epochs must be at least 1")


DEFAULT_CONFIG = TrainConfig(learning_rate=1e-4, epochs=200, l2=0.1, bold_driver=True)


@dataclass
class Evaluation:
    row_count: int
    cost: float
    grad_w: list[float]
    grad_b: float


@dataclass
class FitResult:
    weights: list[float]
    bias: float
    epochs_run: int
    stopped_early: bool
    last_cost: float
    final_rate: float
    history: list[dict] = field(default_factory=list)


def class_weight(label, pos_weight: float | None, neg_weight: float | None):
    pos = 1.0 if pos_weight is None else float(pos_weight)
    neg = 1.0 if neg_weight is None else float(neg_weight)
    return F.when(label == 1, F.lit(pos)).otherwise(F.lit(neg))


def sql_double(x: float) -> str:
    """A double literal in Spark SQL that reads back as exactly ``x``."""
    return repr(float(x)) + "D"


SIGMOID_SQL = "(CASE WHEN z >= 0 THEN 1D / (1D + exp(-z)) ELSE exp(z) / (1D + exp(z)) END)"
LOSS_SQL = "(greatest(z, 0D) - y * z + log1p(exp(-abs(z))))"


def gradient_sql(view: str, dim: int, w: Sequence[float], b: float,
                 pos_weight: float | None = None, neg_weight: float | None = None) -> str:
    """One aggregate over ``view``: m, sum c*loss, sum c*(p-y)*x_i, sum c*(p-y)."""
    pos = 1.0 if pos_weight is None else float(pos_weight)
    neg = 1.0 if neg_weight is None else float(neg_weight)
    z = " + ".join(f"features[{i}] * {sql_double(wi)}" for i, wi in enumerate(w))
    xs = ", ".join(f"features[{i}] AS x{i}" for i in range(dim))
    inner = (f"SELECT CAST(label AS DOUBLE) AS y, {xs}, {z} + {sql_double(b)} AS z, "
             f"CASE WHEN label = 1 THEN {sql_double(pos)} ELSE {sql_double(neg)} END AS c "
             f"FROM {view}")
    err = f"c * ({SIGMOID_SQL} - y)"
    sums = ", ".join(f"sum({err} * x{i}) AS g{i}" for i in range(dim))
    return (f"SELECT count(1) AS m, sum(c * {LOSS_SQL}) AS loss, {sums}, sum({err}) AS gb "
            f"FROM ({inner})")


class ExampleView:
    """The examples registered as a temporary view for the life of a pass."""

    def __init__(self, examples: DataFrame):
        self.spark = examples.sparkSession
        self.name = f"barsignal_examples_{uuid.uuid4().hex}"
        examples.createOrReplaceTempView(self.name)

    def __enter__(self) -> "ExampleView":
        return self

    def __exit__(self, *exc) -> None:
        self.spark.catalog.dropTempView(self.name)


def gradient_sums(examples: DataFrame, dim: int, w: Sequence[float], b: float,
                  pos_weight: float | None = None, neg_weight: float | None = None,
                  blocks: ExampleBlocks | None = None) -> list:
    """One pass: [m, sum c*loss, sum c*(p-y)*x_0 .. x_{dim-1}, sum c*(p-y)].

    A single pass is one SQL aggregate; fits, which repeat it, pass their examples as ``blocks``.
    """
    if blocks is not None:
        pos, neg = (np.array([1.0 if c is None else c], dtype=float) for c in (pos_weight, neg_weight))
        return blocks.sums(np.array([w], dtype=float), np.array([b], dtype=float), pos, neg)[0].tolist()
    with ExampleView(examples) as view:
        return list(view.spark.sql(gradient_sql(view.name, dim, w, b, pos_weight, neg_weight)).collect()[0])


def evaluate(examples: DataFrame, dim: int, w: Sequence[float], b: float, l2: float = 0.0,
             pos_weight: float | None = None, neg_weight: float | None = None,
             blocks: ExampleBlocks | None = None) -> Evaluation:
    """Mean (weighted) log-loss with L2 term and its gradient at (w, b)."""
    return evaluation(gradient_sums(examples, dim, w, b, pos_weight, neg_weight, blocks), w, l2)


def evaluation(sums: Sequence[float], w: Sequence[float], l2: float) -> Evaluation:
    """Cost and gradient from the sums that ``gradient_sums`` returns."""
    m, dim = int(sums[0]), len(w)
    if m == 0:
        raise ValueError("no training examples")
    sq = sum(wi * wi for wi in w)
    cost = sums[1] / m + l2 * sq / (2 * m)
    grad_w = [sums[2 + i] / m + l2 * w[i] / m for i in range(dim)]
    grad_b = sums[2 + dim] / m
    return Evaluation(m, cost, grad_w, grad_b)


def costs_equal(a: float, b: float, tol: float = COST_TOLERANCE) -> bool:
    return abs(a - b) <= tol * max(abs(a), abs(b))


class Descent:
    """The coefficients and step size of one model while it is trained."""

    def __init__(self, dim: int, config: TrainConfig):
        config.validate()
        self.config = config
        self.weights, self.bias = [float(config.init)] * dim, float(config.init)
        self.rate = float(config.learning_rate)
        self._saved = ([0.0] * dim, 0.0, 0.0)
        self._ties = 0
        self.stopped, self.cost = False, float("nan")
        self.history: list[dict] = []

    @property
    def done(self) -> bool:
        return self.stopped or len(self.history) >= self.config.epochs

    def step(self, ev: Evaluation) -> None:
        """Go one step down the gradient, then adapt the rate if asked to."""
        cost = self.cost = ev.cost
        if not math.isfinite(cost):
            raise ArithmeticError(f"cost is not finite at epoch {len(self.history)}")
        self.weights = [wi - self.rate * gi for wi, gi in zip(self.weights, ev.grad_w)]
        self.bias = self.bias - self.rate * ev.grad_b
        self.history.append({"epoch": len(self.history), "cost": cost, "weights": list(self.weights),
                             "bias": self.bias, "learning_rate": self.rate})
        if not self.config.bold_driver:
            return
        saved_w, saved_b, saved_cost = self._saved
        if costs_equal(cost, saved_cost):
            self._ties += 1
            if self._ties >= STOP_TIES:
                self.stopped = True
                return
        else:
            self._ties = 0
            if cost > saved_cost:
                self.rate *= RISE_FACTOR
                self.weights, self.bias = list(saved_w), saved_b
            else:
                self.rate *= FALL_FACTOR
        self._saved = (list(self.weights), self.bias, cost)

    def result(self) -> FitResult:
        return FitResult(weights=self.weights, bias=self.bias, epochs_run=len(self.history),
                         stopped_early=self.stopped, last_cost=self.cost, final_rate=self.rate,
                         history=self.history)


def fit(examples: DataFrame, dim: int, config: TrainConfig = DEFAULT_CONFIG) -> FitResult:
    """Train one model on all rows of ``examples`` (label int, features array).

    ``examples`` is read once and packed; every epoch passes over the packed rows.
    """
    model = Descent(dim, config)
    with ExampleBlocks(examples, dim) as blocks:
        while not model.done:
            model.step(evaluate(examples, dim, model.weights, model.bias, config.l2,
                                config.pos_weight, config.neg_weight, blocks))
    return model.result()


HISTORY_SCHEMA = T.StructType([
    T.StructField("epoch", T.IntegerType()),
    T.StructField("cost", T.DoubleType()),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
    T.StructField("bias", T.DoubleType()),
    T.StructField("learning_rate", T.DoubleType()),
])


def history_frame(spark: SparkSession, result: FitResult) -> DataFrame:
    rows = [(h["epoch"], float(h["cost"]), [float(x) for x in h["weights"]], float(h["bias"]),
             float(h["learning_rate"])) for h in result.history]
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def terms_frame(spark: SparkSession, names: Sequence[str], weights: Sequence[float],
                bias: float | None) -> DataFrame:
    rows = [(n, float(w)) for n, w in zip(names, weights)]
    if bias is not None:
        rows.append(("bias", float(bias)))
    return spark.createDataFrame(rows, "term string, weight double")


def stop_frame(spark: SparkSession, result: FitResult) -> DataFrame:
    return spark.createDataFrame(
        [(result.epochs_run, result.stopped_early, float(result.last_cost), float(result.final_rate))],
        "epochs_run int, stopped_early boolean, last_cost double, final_rate double")


def gradient_frame(spark: SparkSession, ev: Evaluation) -> DataFrame:
    return spark.createDataFrame(
        [(ev.row_count, float(ev.cost), [float(g) for g in ev.grad_w], float(ev.grad_b))],
        "row_count bigint, cost double, grad_w array<double>, grad_b double")


# ---------------------------------------------------------------------------
# Many models at once: one job per epoch for every model.
# ---------------------------------------------------------------------------

FITTED = [T.StructField(name, kind) for name, kind in (
    ("weights", T.ArrayType(T.DoubleType())), ("bias", T.DoubleType()), ("epochs_run", T.IntegerType()),
    ("stopped_early", T.BooleanType()), ("last_cost", T.DoubleType()), ("final_rate", T.DoubleType()))]


def fit_by_key(examples: DataFrame, key: str, dim: int, configs: DataFrame,
               check_every: int = 5, data_key: str | None = None) -> DataFrame:
    """Train one model per value of ``key``, all in the same epoch jobs.

    ``examples`` has ``data_key`` (``key`` unless given), ``label`` and ``features`` padded to
    ``dim``. Models whose configs name the same ``data_key`` train on the same examples.
    ``configs`` has one row per key with learning_rate, epochs, l2, pos_weight,
    neg_weight and bold_driver. Returns one row per key with the final weights,
    bias, epochs_run, stopped_early, last_cost and final_rate. A model without
    examples keeps its zero weights and has run no epoch.

    The driver holds some ``2 * dim`` numbers per model. ``check_every`` has no effect:
    finished models leave the passes at once.
    """
    data_key = data_key or key
    rows = configs.select(key, F.col(data_key).alias("_data"), "learning_rate", "epochs", "l2", "pos_weight",
                          "neg_weight", "bold_driver").collect()

    def column(name: str, default: float = 0.0) -> np.ndarray:
        return np.array([default if r[name] is None else r[name] for r in rows], dtype=float)

    rate, epochs, l2, bold = (column(c) for c in ("learning_rate", "epochs", "l2", "bold_driver"))
    pos, neg = column("pos_weight", 1.0), column("neg_weight", 1.0)
    w, b = np.zeros((len(rows), dim)), np.zeros(len(rows))
    saved_w, saved_b, saved_cost, last_cost = w.copy(), b.copy(), b.copy(), np.full(len(rows), np.nan)
    ties, epochs_run, stopped, live = (np.zeros(len(rows), dtype=t) for t in (int, int, bool, bool))
    live |= epochs >= 1
    members: dict[object, list[int]] = {}
    for i, r in enumerate(rows):
        members.setdefault(r["_data"], []).append(i)
    with ExampleBlocks(examples, dim, data_key, {k: np.array(v) for k, v in members.items()}) as blocks:
        while live.any():
            sums = blocks.sums(w, b, pos, neg, live)
            live &= sums[:, 0] > 0
            m = np.maximum(sums[:, 0], 1)
            with np.errstate(all="ignore"):
                cost = sums[:, 1] / m + l2 * (w * w).sum(axis=1) / (2 * m)
                new_w = w - rate[:, None] * (sums[:, 2:-1] + l2[:, None] * w) / m[:, None]
                new_b = b - rate * sums[:, -1] / m
            if not np.isfinite(cost[live]).all():
                raise ArithmeticError(f"cost is not finite at epoch {int(epochs_run[live].max())}")
            adapts = live & (bold != 0)
            equal = np.abs(cost - saved_cost) <= COST_TOLERANCE * np.maximum(np.abs(cost), np.abs(saved_cost))
            ties = np.where(adapts & equal, ties + 1, 0)
            rose, fell = adapts & ~equal & (cost > saved_cost), adapts & ~equal & (cost < saved_cost)
            w, b = np.where(live[:, None], new_w, w), np.where(live, new_b, b)
            w, b = np.where(rose[:, None], saved_w, w), np.where(rose, saved_b, b)
            rate = np.where(rose, rate * RISE_FACTOR, np.where(fell, rate * FALL_FACTOR, rate))
            last_cost, epochs_run = np.where(live, cost, last_cost), epochs_run + live
            stopped |= adapts & (ties >= STOP_TIES)
            live &= ~stopped & (epochs_run < epochs)
            saved_w, saved_b, saved_cost = w.copy(), b.copy(), cost
    schema = T.StructType([configs.schema[key], *FITTED])
    return configs.sparkSession.createDataFrame(
        [(r[0], *values) for r, *values in zip(rows, w.tolist(), b.tolist(), epochs_run.tolist(), stopped.tolist(),
                                               [None if math.isnan(c) else c for c in last_cost.tolist()], rate.tolist())], schema)
