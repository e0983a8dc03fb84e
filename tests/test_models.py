"""Loss, gradient, training, scoring and metrics on hand-worked inputs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from barsignal.operators import dataset as D
from barsignal.plans import lbfgs as LB
from barsignal.plans import example_blocks
from barsignal.plans import logistic as L
from barsignal.plans import scoring as S

LN2 = math.log(2.0)


@pytest.fixture()
def four(spark):
    return spark.createDataFrame([(1, [1.0, 0.0]), (0, [0.0, 1.0]), (1, [1.0, 1.0]),
                                  (0, [-1.0, 0.0])], "label int, features array<double>")


def test_zero_weights(four):
    ev = L.evaluate(four, 2, [0.0, 0.0], 0.0)
    assert ev.row_count == 4
    assert ev.cost == pytest.approx(LN2)
    assert ev.grad_w == pytest.approx([-0.375, 0.0])
    assert ev.grad_b == pytest.approx(0.0, abs=1e-15)


def test_class_weights_follow_label_one_first(four):
    ev = L.evaluate(four, 2, [0.0, 0.0], 0.0, pos_weight=2.0, neg_weight=3.0)
    assert ev.cost == pytest.approx(2.5 * LN2)
    assert ev.grad_w == pytest.approx([-0.875, 0.125])
    assert ev.grad_b == pytest.approx(0.25)


def test_l2_term(four):
    base = L.evaluate(four, 2, [1.0, -2.0], 0.0)
    reg = L.evaluate(four, 2, [1.0, -2.0], 0.0, l2=0.1)
    assert reg.cost - base.cost == pytest.approx(0.0625)
    assert np.subtract(reg.grad_w, base.grad_w) == pytest.approx([0.025, -0.05])


def test_gradient_matches_finite_differences(four):
    w, b, h = [0.3, -0.7], 0.2, 1e-6
    ev = L.evaluate(four, 2, w, b, l2=0.1, pos_weight=1.5, neg_weight=0.5)
    for i in range(2):
        up, down = list(w), list(w)
        up[i] += h
        down[i] -= h
        num = (L.evaluate(four, 2, up, b, 0.1, 1.5, 0.5).cost -
               L.evaluate(four, 2, down, b, 0.1, 1.5, 0.5).cost) / (2 * h)
        assert ev.grad_w[i] == pytest.approx(num, rel=1e-5)


def test_one_epoch_and_scoring(spark, four):
    fit = L.fit(four, 2, L.TrainConfig(learning_rate=1.0, epochs=1))
    assert fit.weights == pytest.approx([0.375, 0.0])
    assert fit.bias == pytest.approx(0.0, abs=1e-15)
    scored = S.predict_label(S.predict_probability(four, fit.weights, fit.bias)).collect()
    assert [r["probability"] for r in scored] == pytest.approx(
        [0.592667, 0.5, 0.592667, 0.407333], abs=1e-6)
    assert [r["prediction"] for r in scored] == [1, 0, 1, 0]


def test_saturated_weights_keep_cost_finite(four):
    assert math.isfinite(L.evaluate(four, 2, [800.0, 0.0], 0.0).cost)


def test_bold_driver_stops_after_four_ties(spark):
    # Zero gradient at zero weights: epoch 0 counts as a rise, then four ties.
    rows = spark.createDataFrame([(1, [1.0]), (0, [1.0])], "label int, features array<double>")
    fit = L.fit(rows, 1, L.TrainConfig(learning_rate=1.0, epochs=50, bold_driver=True))
    assert fit.stopped_early and fit.epochs_run == 5
    assert [h["epoch"] for h in fit.history] == [0, 1, 2, 3, 4]
    assert fit.history[0]["cost"] == pytest.approx(LN2)
    assert fit.final_rate == pytest.approx(0.5)


def test_bold_driver_rates_and_dropped_steps(four, monkeypatch):
    # Scripted costs with gradient 1: rise, tie, fall, rise, four ties.
    costs = iter([0.69, 0.69, 0.60, 0.65, 0.65, 0.65, 0.65, 0.65])
    monkeypatch.setattr(L, "evaluate", lambda *_: L.Evaluation(4, next(costs), [1.0], 0.0))
    fit = L.fit(four, 1, L.TrainConfig(learning_rate=1.0, epochs=50, bold_driver=True))
    assert [h["learning_rate"] for h in fit.history] == pytest.approx(
        [1.0, 0.5, 0.5, 0.525, 0.2625, 0.2625, 0.2625, 0.2625])
    assert [h["weights"][0] for h in fit.history] == pytest.approx(
        [-1.0, -0.5, -1.0, -1.525, -1.2625, -1.525, -1.7875, -2.05])
    assert fit.stopped_early and fit.final_rate == pytest.approx(0.2625)


def test_settings_share_one_set_of_examples(spark, four):
    cfg = spark.createDataFrame([(1, 7, 0.5, 4, 0.0, None, None, False),
                                 (2, 7, 0.1, 6, 0.2, None, None, False)],
                                "k int, data int, learning_rate double, epochs int, l2 double, "
                                "pos_weight double, neg_weight double, bold_driver boolean")
    out = L.fit_by_key(four.withColumn("data", F.lit(7)), "k", 2, cfg, data_key="data").collect()
    want = {1: L.fit(four, 2, L.TrainConfig(learning_rate=0.5, epochs=4)),
            2: L.fit(four, 2, L.TrainConfig(learning_rate=0.1, epochs=6, l2=0.2))}
    assert sorted(r["k"] for r in out) == [1, 2]
    for r in out:
        assert list(r["weights"]) == pytest.approx(want[r["k"]].weights, rel=1e-9, abs=1e-12)
        assert r["last_cost"] == pytest.approx(want[r["k"]].last_cost, rel=1e-12)


def test_keyed_training_raises_when_a_cost_is_not_finite(spark):
    # The first step overflows the weight.
    rows = spark.createDataFrame([(1, 1, [1e200]), (1, 0, [-1e200])],
                                 "k int, label int, features array<double>")
    cfg = spark.createDataFrame([(1, 1e200, 9, 0.0, None, None, False)],
                                "k int, learning_rate double, epochs int, l2 double, "
                                "pos_weight double, neg_weight double, bold_driver boolean")
    with pytest.raises(ArithmeticError):
        L.fit_by_key(rows, "k", 1, cfg).collect()


def test_keyed_training_equals_single_models(spark, four):
    both = four.withColumn("k", F.lit(1)).unionByName(
        four.withColumn("k", F.lit(2)).withColumn("label", 1 - F.col("label")))
    cfg = spark.createDataFrame([(1, 0.5, 6, 0.1, None, None, True),
                                 (2, 0.5, 6, 0.0, 2.0, 1.0, False)],
                                "k int, learning_rate double, epochs int, l2 double, "
                                "pos_weight double, neg_weight double, bold_driver boolean")
    out = {r["k"]: r for r in L.fit_by_key(both, "k", 2, cfg, check_every=2).collect()}
    one = L.fit(four, 2, L.TrainConfig(learning_rate=0.5, epochs=6, l2=0.1, bold_driver=True))
    two = L.fit(both.filter("k = 2"), 2,
                L.TrainConfig(learning_rate=0.5, epochs=6, pos_weight=2.0, neg_weight=1.0))
    for got, want in ((out[1], one), (out[2], two)):
        assert list(got["weights"]) == pytest.approx(want.weights, rel=1e-9, abs=1e-12)
        assert got["bias"] == pytest.approx(want.bias, rel=1e-9, abs=1e-12)
        assert got["epochs_run"] == want.epochs_run
        assert got["last_cost"] == pytest.approx(want.last_cost, rel=1e-12)
        assert got["final_rate"] == pytest.approx(want.final_rate)


def test_packed_passes_equal_the_sql_aggregate(spark):
    rows = spark.range(0, 30_000, 1, 3).select(
        F.when(F.col("id") % 10 > 0, F.col("id") % 3).alias("k"), (F.hash("id") % 2 == 0).cast("int").alias("label"),
        F.array(F.sin("id"), F.when(F.col("id") % 3 > 0, F.cos("id")).otherwise(0.0)).alias("features"))
    w, b, pos, neg = np.array([[0.3, -2.0], [0.1, 9.0], [1.0, 1.0]]), np.array([0.2, 0.0, 1.0]), np.array([1.0, 2.0, 1.0]), np.ones(3)
    with example_blocks.ExampleBlocks(rows, 2, "k", {0: np.array([0, 1]), 2: np.array([1, 2])}) as blocks:
        sums = blocks.sums(w, b, pos, neg, np.array([True, True, False]))
        # Few large blocks: a pass must not handle rows one by one.
        assert blocks.blocks.count() <= 3 * 3 * 2
    for model, own in ((0, "k = 0"), (1, "k in (0, 2)")):
        want = L.gradient_sums(rows.filter(own), 2, w[model], b[model], pos[model])
        assert sums[model].tolist() == pytest.approx(want, rel=1e-9)
    assert not sums[2].any()


def test_row_zscore_and_split(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0, 4.0, 5.0), (7.0, 7.0, 7.0, 7.0, 7.0)],
                               "a double, b double, c double, d double, e double")
    out = D.with_row_zscore(df, ["a", "b", "c", "d", "e"]).collect()
    assert list(out[0]["features"]) == pytest.approx(
        [-1.414214, -0.707107, 0.0, 0.707107, 1.414214], abs=1e-6)
    assert out[1]["features"] is None
    tenths = spark.createDataFrame([(0.1, 0.1, 0.1)], "a double, b double, c double")
    assert D.with_row_zscore(tenths, ["a", "b", "c"]).collect()[0]["features"] is None
    for n, train in ((10, 7), (11, 8), (1, 0)):
        rows = spark.createDataFrame([("S", p) for p in range(1, n + 1)], "symbol string, position long")
        split = D.chronological_split(rows, 0.8, block_rows=3).collect()
        assert sum(r["split"] == "train" for r in split) == train
        assert sorted(r["split_position"] for r in split) == list(range(1, n + 1))


def test_lbfgs_reaches_the_optimum(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 3))
    y = (x @ np.array([1.5, -2.0, 0.5]) + rng.normal(size=400) > 0).astype(int)
    df = spark.createDataFrame([(int(a), [float(v) for v in b]) for a, b in zip(y, x)],
                               "label int, features array<double>")
    w = LB.fit_lbfgs(df)
    ev = L.evaluate(df, 3, w, 0.0)
    assert max(abs(g) for g in ev.grad_w) < 1e-4
    # An independent Newton fit of the same loss.
    beta = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-(x @ beta)))
        beta -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]), x.T @ (p - y))
    p = 1 / (1 + np.exp(-(x @ beta)))
    best = float(np.mean(-y * np.log(p) - (1 - y) * np.log(1 - p)))
    assert ev.cost == pytest.approx(best, rel=1e-6)


def test_stored_model_scores_match_numpy(spark):
    import datetime as dt
    feats = ["5d_close_pct", "1d_volume_pct", "ma200_Adj_Close"]
    rows = [("A", dt.datetime(2020, 1, d), 0.1 * d, -0.2 + d / 10, 1.0 + d / 100) for d in range(1, 8)]
    rows.append(("B", dt.datetime(2020, 1, 9), 0.5, 0.5, 0.5))  # zero spread
    df = spark.createDataFrame(rows, "symbol string, bar_time timestamp, `5d_close_pct` double, "
                                     "`1d_volume_pct` double, `ma200_Adj_Close` double")
    # Made-up stored models.
    models = [
        {"model_id": 1, "features": feats, "weights": [0.5, -1.0, 2.0], "bias": 0.3,
         "threshold": 0.5, "scaling": "row_zscore"},
        {"model_id": 2, "features": feats[:2], "weights": [3.0, 1.0], "bias": None,
         "threshold": 0.6, "scaling": "none"},
    ]
    got = {(r["model_id"], r["symbol"], r["bar_time"]): (r["probability"], r["prediction"])
           for r in S.stored_model_scores(df, models).collect()}
    want = {}
    for sym, t, *x in rows:
        for m in models:
            v = np.array([x[feats.index(f)] for f in m["features"]])
            if m["scaling"] == "row_zscore":
                if v.std() == 0:
                    continue
                v = (v - v.mean()) / v.std()
            p = 1 / (1 + math.exp(-(v @ np.array(m["weights"]) + (m["bias"] or 0.0))))
            want[(m["model_id"], sym, t)] = (p, int(p > m["threshold"]))
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == pytest.approx(want[k][0], rel=1e-12)
        assert got[k][1] == want[k][1]


def test_latest_signal_is_the_newest_bars(spark):
    scores = spark.createDataFrame(
        [(1, "A", 1, 0.9, 1), (1, "A", 3, 0.2, 0), (1, "A", 2, 0.8, 1), (1, "B", 1, 0.7, 1), (2, "A", 2, 0.4, 0)],
        "model_id long, symbol string, bar_time int, probability double, prediction int")
    out = S.latest_signals(scores).collect()
    assert sorted(map(tuple, out)) == [(1, "A", 3, 0.2, 0), (1, "B", 1, 0.7, 1), (2, "A", 2, 0.4, 0)]


def test_quantiles_keep_the_rank_bound(spark):
    fm = spark.range(1, 20_001).select(F.col("id").cast("double").alias("x"))
    out = D.feature_quantiles(fm, ["x"], [0.01, 0.5, 0.99]).collect()
    assert len(out) == 3
    for r in out:
        assert abs(r["value"] - r["quantile"] * 20_000) <= 3
