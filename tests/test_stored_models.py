"""Backtests, model ranking and yearly retraining against plain Python over small rows."""

from __future__ import annotations

import random
import re
import statistics

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barsignal import jobs
from barsignal.operators import dataset as D
from barsignal.plans import backtest, logistic, scoring, walk_forward
from barsignal.plans.stored_models_sql import SCORE_ROWS
from barsignal.schemas import FEATURE_COLUMNS, MODELS
from barsignal.plans.widest_gaps import BINS, Comparison, widest_gaps
from barsignal.workspace import Workspace


@pytest.mark.parametrize("block_rows", [7, 100_000])
def test_backtest_equals_a_walk_through_the_series(spark, block_rows):
    rnd = random.Random(1)
    rows = [(m, s, 5 * k, rnd.randrange(2), rnd.uniform(-0.3, 0.35)) for m in (1, 2) for s in "ab" for k in range(1, 60)]
    found = backtest.follow_signals(spark.createDataFrame(
        rnd.sample(rows, len(rows)), "model_id long, symbol string, position long, prediction int, forward_return double"), block_rows)
    assert found.count() == 4
    for row in found.collect():
        value = high = hold = 1.0
        fall = 0.0
        own = [r for r in rows if r[:2] == (row["model_id"], row["symbol"])]
        for *_, buy, gain in own:
            value, hold = value * (1 + gain if buy else 1), hold * (1 + gain)
            high = max(high, value)
            fall = max(fall, 1 - value / high)
        assert [row[c] for c in ("strategy_value", "hold_value", "max_drawdown")] == pytest.approx([value, hold, fall])
        assert (row["decisions"], row["buys"], row["wins"]) == (59, sum(r[3] for r in own), sum(r[3] and r[4] > 0 for r in own))


def test_latest_signals_are_found_without_sorting_all_scores(spark):
    rows = [(m, s, d, d / 10 + m, d % 2) for m in (1, 2) for s in "ab" for d in range(1, 9)]
    scores = spark.createDataFrame(rows, "model_id long, symbol string, day int, probability double, prediction int")
    found = scoring.latest_signals(scores.withColumn("bar_time", F.timestamp_seconds(F.col("day") * 86400)))
    assert "SortAggregate" not in found._jdf.queryExecution().sparkPlan().toString()
    assert sorted((r["model_id"], r["symbol"], r["bar_time"].day, r["probability"], r["prediction"]) for r in found.collect()) == [
        (m, s, 9, 0.8 + m, 0) for m in (1, 2) for s in "ab"]


def test_scoring_statement_finds_each_deviation_once(spark):
    names = list(FEATURE_COLUMNS)
    rows = spark.range(3).select(F.lit("a").alias("symbol"), F.timestamp_seconds("id").alias("bar_time"),
                                 *[(F.col("id") * i + i * i + 0.5).alias(c) for i, c in enumerate(names)])
    models = spark.createDataFrame([(1, names[:3], [1.0, 2.0, -1.0], None, 0.5, "row_zscore"), (2, names[:3], [0.5, 0.0, 1.0], 0.25, 0.5, "row_zscore"),
                                    (3, names[:2], [1.0, -1.0], 0.0, 0.5, "none"), (4, names[:2], [1.0], 0.0, 0.5, "none")], MODELS.simpleString().replace(
        "setting_id:bigint,method:string,", "").replace(",trained_at:timestamp", ""))
    found = spark.sql(SCORE_ROWS, scorable_rows=rows, models=models)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search(r"lambdafunction\([^\n]*sqrt", plan, re.IGNORECASE)
    got = {(r["model_id"], r["bar_time"].second): r["score"] for r in found.collect()}
    assert len(got) == 9
    for model in models.filter("model_id < 4").collect():
        for k in range(3):
            x = [k * i + i * i + 0.5 for i in range(len(model["features"]))]
            if model["scaling"] != "none":
                x = [(v - statistics.fmean(x)) / statistics.pstdev(x) for v in x]
            want = sum(v * w for v, w in zip(x, model["weights"])) + (model["bias"] or 0)
            assert got[model["model_id"], k] == pytest.approx(want, rel=1e-9)


def test_yearly_models_equal_single_fits(spark, small_dir):
    ws = Workspace(spark, small_dir, job="test", block_rows=500)
    config = logistic.TrainConfig(learning_rate=0.5, epochs=4, l2=0.1, bold_driver=True)
    found = {r["year"]: r for r in walk_forward.evaluate_years(ws, ws.features(), config).collect()}
    examples, models = ws.read("yearly_examples"), {r["year"]: r for r in ws.read("yearly_models").collect()}
    usable = D.with_row_zscore(D.complete_rows(ws.features()), D.DEFAULT_FEATURES).filter("features is not null")
    assert examples.count() == usable.count()
    assert len(found) > 3 and found.keys() == models.keys()
    assert found[max(found)]["train_rows"] > found[min(found)]["train_rows"]
    for year in (min(found), max(found)):
        own = examples.filter(F.col("known_year") < year)
        fit = logistic.fit(own, 5, config)
        assert models[year]["weights"] == pytest.approx(fit.weights, rel=1e-9) and own.count() == found[year]["train_rows"]
        row = found[year]
        assert row["tp"] + row["fp"] + row["fn"] + row["tn"] == examples.filter(F.col("year") == year).count() == row["test_rows"]


def test_labels_are_known_at_the_fifth_later_bar(spark, small_dir):
    ws = Workspace(spark, small_dir, job="test", block_rows=300)
    timed = walk_forward.with_label_time(ws.features(), block_rows=300)
    later = ws.features().select("symbol", (F.col("position") - 5).alias("position"), F.col("bar_time").alias("want"))
    joined = timed.join(later, ["symbol", "position"], "left")
    assert timed.count() == ws.features().count()
    assert joined.filter("not (label_time <=> want)").count() == 0


def test_scoring_needs_no_written_feature_table(spark, small_dir):
    ws = Workspace(spark, small_dir, job="test", block_rows=500)
    scores = ws.write("scores", jobs._stored_model_scores(ws))
    assert ws._written == {"bars_chosen", "rejected_models", "scores"}
    models, _ = scoring.split_models(ws.table("models"))
    want = scoring.stored_model_scores(D.scorable_rows(ws.features()), models)
    assert scores.count() == want.count() > 0
    assert scores.exceptAll(want).count() == 0


def test_widest_gaps_equal_those_over_all_values_and_put_few_in_order(spark):
    rng = np.random.default_rng(4)
    n = 20_000
    age, usable = rng.integers(0, 3, n), rng.integers(0, 4, n)
    x, ties = rng.normal(size=n) + 0.4 * age, rng.integers(0, 5, n) + 0.0
    score = np.where(usable & 2, x * x, np.nan)
    rows = spark.createDataFrame(pd.DataFrame({"age": age, "usable": usable, "x": x, "ties": ties, "score": score})).repartition(3)
    rows = rows.withColumn("score", F.nanvl("score", F.lit(None)))
    comparisons = [Comparison(0, 0, None), Comparison(0, 1, 0), Comparison(1, 1, None), Comparison(2, 0, 1), Comparison(0, 2, None)]
    ws = Workspace(spark, "", job="test")
    found = {r["comparison"]: r for r in widest_gaps(ws, rows, ["x", "ties", "score"], comparisons).collect()}
    for i, c in enumerate(comparisons):
        value, counts = (x, ties, score)[c.column], np.ones(n, dtype=bool) if c.needs is None else (usable >> c.needs) % 2 == 1
        old, new = (np.sort(value[counts & side]) for side in (age <= c.old_upto, age > c.old_upto))
        assert (found[i]["old_rows"], found[i]["new_rows"]) == (len(old), len(new))
        if not len(new):
            assert found[i]["gap"] is None
            continue
        every = np.concatenate([old, new])
        gaps = np.abs(np.searchsorted(old, every, "right") / len(old) - np.searchsorted(new, every, "right") / len(new))
        assert found[i]["gap"] == pytest.approx(gaps.max(), abs=1e-12)
    opened = {r["comparison"]: len(r["bins"]) // 8 for r in ws.read("gap_bounds").collect()}
    assert 0 < opened[0] < BINS / 4
