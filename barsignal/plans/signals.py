"""The whole buy/sell job: raw bars to test-period signals and their scores.

    bars -> clean bars (+ quarantine) -> feature table -> warm-up trim ->
    usable rows -> chronological split -> row z-score -> examples ->
    gradient descent with bold driver -> test predictions -> metrics

Every step is a Spark plan; each written table is read back by the next step.
One model is shared by all series, or (``per_symbol_models``) one model per
series trained in the same epoch jobs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignal.functions.columns import sigmoid
from barsignal.operators import dataset as D
from barsignal.plans import logistic as L
from barsignal.plans import metrics as M
from barsignal.plans import scoring as S
from barsignal.schemas import DEFAULT_FEATURES, HORIZON_ROWS, TRAIN_FRACTION, WARMUP_ROWS
from barsignal.workspace import Workspace, test_rows, train_rows


@dataclass
class SignalRun:
    predictions: DataFrame
    metrics: DataFrame
    history: DataFrame
    fit: L.FitResult
    examples: DataFrame


def train_on(examples: DataFrame, dim: int, config: L.TrainConfig) -> L.FitResult:
    """Fit one model on the train rows."""
    return L.fit(train_rows(examples).select("label", "features"), dim, config)


def buy_sell_signals(ws: Workspace, config: L.TrainConfig = L.DEFAULT_CONFIG,
                     warmup: int = WARMUP_ROWS, horizon: int = HORIZON_ROWS,
                     train_fraction: float = TRAIN_FRACTION,
                     features: Sequence[str] = DEFAULT_FEATURES, scaling: str = "row_zscore",
                     threshold: float = 0.5, clean: DataFrame | None = None,
                     tag: str = "") -> SignalRun:
    """Run the whole job on clean bars with the given settings.

    Clean bars, feature table, examples, training history, test predictions
    and the metrics row are all written tables of the workspace.
    """
    feats = ws.features(horizon, clean=clean, name=f"features{tag}")
    return signals_from_features(ws, feats, config, warmup, train_fraction, features, scaling,
                                 threshold, tag=tag)


def signals_from_features(ws: Workspace, feats: DataFrame,
                          config: L.TrainConfig = L.DEFAULT_CONFIG, warmup: int = WARMUP_ROWS,
                          train_fraction: float = TRAIN_FRACTION,
                          features: Sequence[str] = DEFAULT_FEATURES,
                          scaling: str = "row_zscore", threshold: float = 0.5,
                          order: str = "bar_time", tag: str = "") -> SignalRun:
    """Examples, training, test predictions and metrics from a feature table."""
    usable = D.complete_rows(feats, warmup)
    split = D.chronological_split(usable, train_fraction, ws.block_rows)
    examples = ws.write(f"examples{tag}", D.training_examples(split, features, scaling, order),
                        ["split"])
    fit = train_on(examples, len(features), config)
    history = ws.write(f"training_history{tag}", L.history_frame(ws.spark, fit))
    scored = S.predict_label(S.predict_probability(test_rows(examples), fit.weights, fit.bias),
                             threshold)
    predictions = ws.write(f"test_predictions{tag}", scored.select(
        "symbol", order, "label", "probability", "prediction"))
    metrics = ws.write(f"metrics{tag}", M.evaluation_row(predictions))
    return SignalRun(predictions, metrics, history, fit, examples)


def per_symbol_models(ws: Workspace, examples: DataFrame,
                      config: L.TrainConfig = L.DEFAULT_CONFIG,
                      features: Sequence[str] = DEFAULT_FEATURES,
                      threshold: float = 0.5) -> DataFrame:
    """Train and evaluate a separate model for every symbol with train and test rows."""
    dim = len(features)
    sizes = examples.groupBy("symbol").agg(
        F.count_if(F.col("split") == D.TRAIN).cast("long").alias("train_rows"),
        F.count_if(F.col("split") == D.TEST).cast("long").alias("test_rows"))
    eligible = ws.write("symbol_sizes", sizes.filter((F.col("train_rows") > 0) &
                                                     (F.col("test_rows") > 0)))
    configs = eligible.select(
        "symbol", F.lit(float(config.learning_rate)).alias("learning_rate"),
        F.lit(int(config.epochs)).alias("epochs"), F.lit(float(config.l2)).alias("l2"),
        F.lit(config.pos_weight).cast("double").alias("pos_weight"),
        F.lit(config.neg_weight).cast("double").alias("neg_weight"),
        F.lit(bool(config.bold_driver)).alias("bold_driver"))
    # Rows of a symbol side by side fill whole blocks; a long series still spreads over tasks.
    parts = int(ws.spark.conf.get("spark.sql.shuffle.partitions"))
    train = train_rows(examples).repartitionByRange(parts, "symbol", "bar_time").select("symbol", "label", "features")
    models = ws.write("symbol_models", L.fit_by_key(train, "symbol", dim, configs))
    terms = models.select("symbol", F.posexplode(F.concat(
        "weights", F.array("bias"))).alias("i", "weight"))
    names = F.array(*[F.lit(n) for n in list(features) + ["bias"]])
    ws.write("symbol_model_terms", terms.select("symbol", F.element_at(names, F.col("i") + 1)
                                                .alias("term"), "weight"))
    scored = score_by_key(test_rows(examples), models, "symbol", dim)
    scored = scored.withColumn("prediction", (F.col("probability") > F.lit(threshold)).cast("int"))
    ev = M.grouped_evaluation(scored, ["symbol"]).drop("test_rows")
    out = eligible.join(ev, "symbol").join(models.select("symbol", "epochs_run"), "symbol")
    return out.select("symbol", "train_rows", "test_rows",
                      F.col("epochs_run").cast("int").alias("epochs_run"),
                      "tp", "fp", "fn", "tn", "precision", "recall", "f1")


def score_by_key(examples: DataFrame, models: DataFrame, key: str, dim: int,
                 carry: Sequence[str] = ()) -> DataFrame:
    """Probability of each example under each model (weights, bias) of its key.

    ``carry``: further columns of the models to keep.

    The model table has one small row per key and is broadcast; its row count
    is checked first, and a larger table is joined by a shuffle instead.
    """
    small = models.count() <= L.BROADCAST_MODELS
    m = models.select(key, *carry, "weights", "bias")
    joined = examples.join(F.broadcast(m) if small else m, key)
    x = [F.col("features").getItem(i) for i in range(dim)]
    w = [F.col("weights").getItem(i) for i in range(dim)]
    z = sum((xi * wi for xi, wi in zip(x[1:], w[1:])), x[0] * w[0]) + F.col("bias")
    return joined.withColumn("probability", sigmoid(z)).drop("weights", "bias")


def setting_problems(row: dict) -> str | None:
    """Why a training setting cannot run, or None if it is valid."""
    rate = row.get("learning_rate")
    if rate is None or rate != rate or not rate > 0:
        return "learning_rate missing or not above 0"
    if row.get("epochs") is None or row["epochs"] < 1:
        return "epochs below 1"
    if row.get("scaling") not in ("row_zscore", "none"):
        return "unknown scaling"
    if not row.get("features"):
        return "no features"
    return None


def example_recipe(row: dict) -> tuple[int, int, float, tuple[str, ...], str]:
    """What a setting's examples depend on."""
    return (int(row["horizon_rows"]), int(row["warmup_rows"]), float(row["train_fraction"]),
            tuple(row["features"]), row["scaling"])


def hyperparameter_sweep(ws: Workspace, settings: DataFrame) -> DataFrame:
    """One model per valid setting, trained side by side and scored on its test rows.

    The settings table is a fixed list of configurations, so it is read on the
    driver. Settings that differ only in how they train share one set of examples,
    built from the feature table of their horizon and padded to a common width.
    ``fit_by_key`` trains all settings in the same epoch jobs.
    """
    rows = [r.asDict() for r in settings.collect()]
    rejected = [(r["setting_id"], why) for r in rows if (why := setting_problems(r))]
    ws.write("rejected_settings", ws.spark.createDataFrame(
        rejected, "setting_id bigint, reason string"))
    valid = [r for r in rows if setting_problems(r) is None]
    if not valid:
        return ws.spark.createDataFrame([], SWEEP_SCHEMA)
    dim = max(len(r["features"]) for r in valid)
    sets: dict[tuple, int] = {}
    set_of = [sets.setdefault(example_recipe(r), len(sets)) for r in valid]
    parts = []
    for (horizon, warmup, fraction, features, scaling), set_id in sets.items():
        split = ws.split(ws.features(horizon), warmup, fraction)
        ex = D.training_examples(split, features, scaling)
        pad = dim - len(features)
        if pad:
            ex = ex.withColumn("features", F.concat("features", F.array_repeat(F.lit(0.0), pad)))
        parts.append(ex.select(F.lit(set_id).alias("set_id"), "split", "label", "features"))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    examples = ws.write("sweep_examples", union, ["split"])
    configs = ws.spark.createDataFrame(
        [(int(r["setting_id"]), set_id, float(r["learning_rate"]), int(r["epochs"]), float(r["l2"]),
          r["pos_weight"], r["neg_weight"], bool(r["bold_driver"]), float(r["threshold"]))
         for r, set_id in zip(valid, set_of)],
        "setting_id bigint, set_id int, learning_rate double, epochs int, l2 double, pos_weight double, "
        "neg_weight double, bold_driver boolean, threshold double")
    train = train_rows(examples).select("set_id", "label", "features")
    models = ws.write("sweep_models", L.fit_by_key(train, "setting_id", dim, configs, data_key="set_id"))
    chosen = models.join(configs.select("setting_id", "set_id", "threshold"), "setting_id")
    scored = score_by_key(test_rows(examples), chosen, "set_id", dim, ["setting_id", "threshold"])
    scored = scored.withColumn("prediction",
                               (F.col("probability") > F.col("threshold")).cast("int"))
    ev = M.grouped_evaluation(scored, ["setting_id"])
    out = models.select("setting_id", "epochs_run", "last_cost").join(ev, "setting_id", "left")
    return out.select("setting_id", F.col("epochs_run").cast("int").alias("epochs_run"),
                      "last_cost",
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("tp", "fp", "fn", "tn")],
                      *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("precision", "recall", "f1")])


SWEEP_SCHEMA = ("setting_id bigint, epochs_run int, last_cost double, tp bigint, fp bigint, "
                "fn bigint, tn bigint, precision double, recall double, f1 double")
