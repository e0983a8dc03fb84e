"""Whole jobs, from raw bars to predictions and metrics, against SQL and a plain solver."""

from __future__ import annotations

import numpy as np
import pytest

from barsignal import jobs
from barsignal.operators import dataset_sql
from barsignal.plans import logistic_sql
from frames import assert_frames_match, duck, spark_pdf


def newton(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights without intercept or penalty, solved to convergence."""
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.lstsq(x.T @ (x * (p * (1 - p))[:, None]), x.T @ (p - y), rcond=None)[0]
    return w


def test_signals_of_all_series(spark, small_dir):
    want = duck(small_dir).execute(logistic_sql.BUY_SELL_SIGNALS_SQL).fetchdf()
    assert len(want) > 50
    assert_frames_match(spark_pdf(jobs.buy_sell_signals(spark, small_dir)), want, ["symbol", "bar_time"])


def test_signals_of_one_series(spark, small_dir):
    con = duck(small_dir)
    symbol = con.execute("SELECT upper(trim(symbol)) FROM bars GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1").fetchone()[0]
    con.execute("CREATE TABLE own AS SELECT * FROM bars WHERE upper(trim(symbol)) = ?", [symbol])
    con.execute("DROP VIEW bars")
    con.execute("ALTER TABLE own RENAME TO bars")
    want = con.execute(logistic_sql.BUY_SELL_SIGNALS_SQL).fetchdf()
    assert len(want) > 0 and set(want["symbol"]) == {symbol}
    assert_frames_match(spark_pdf(jobs.buy_sell_one_series(spark, small_dir, symbol)), want, ["symbol", "bar_time"])


def test_comparison_of_both_models(spark, small_dir):
    con = duck(small_dir)
    examples = con.execute(dataset_sql.TRAINING_SET_SQL).fetchdf()
    examples["bar_time"] = examples["bar_time"].dt.tz_localize(None).astype("datetime64[ns]")
    x, y = np.array(examples["features"].tolist()), examples["label"].to_numpy()
    train = (examples["split"] == "train").to_numpy()
    margin = x @ newton(x[train], y[train])

    found = spark_pdf(jobs.lbfgs_predict(spark, small_dir)).astype({"bar_time": "datetime64[ns]"}).merge(
        examples[~train].assign(margin=margin[~train]), on=["symbol", "bar_time"], suffixes=("", "_want"))
    assert len(found) == (~train).sum() and (found["label"] == found["label_want"]).all()
    clear = found["margin"].abs() > 1e-3
    assert ((found["margin"] > 0) == (found["prediction"] == 1))[clear].all() and clear.mean() > 0.9

    rows = spark_pdf(jobs.model_comparison(spark, small_dir)).set_index("model")
    own = con.execute(logistic_sql.BUY_SELL_METRICS_SQL).fetchdf().iloc[0]
    assert rows.loc["gradient_descent"].to_list() == pytest.approx(own.to_list())
    other, chosen, label = rows.loc["lbfgs"], found["prediction"] == 1, found["label"] == 1
    counts = [(chosen & label).sum(), (chosen & ~label).sum(), (~chosen & label).sum(), (~chosen & ~label).sum()]
    assert other[["tp", "fp", "fn", "tn"]].to_list() == counts
    assert other["precision"] == pytest.approx(counts[0] / max(1, counts[0] + counts[1]))
