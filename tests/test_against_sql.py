"""Jobs over the small and the odd tables, compared with their reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from barsignal import jobs
from barsignal.operators import bars as B
from barsignal.operators import bars_sql, calendar_sql, daily_sql, dataset_sql, indicators_sql
from barsignal.plans import distributions_sql, logistic_sql, scoring_sql, stored_models_sql
from barsignal.session import read_table
from frames import assert_frames_match, duck, spark_pdf

CASES = [
    ("bar_ingest_clean", jobs.bar_ingest_clean, bars_sql.CLEAN_BARS_SQL),
    ("bar_quarantine", jobs.bar_quarantine, bars_sql.BAR_QUARANTINE_SQL),
    ("bar_quality_report", jobs.bar_quality_report, bars_sql.BAR_QUALITY_REPORT_SQL),
    ("indicator_bank", jobs.indicator_bank, indicators_sql.FEATURE_TABLE_SQL),
    ("gain_loss", jobs.gain_loss, indicators_sql.GAIN_LOSS_SQL),
    ("rsi_volume", jobs.rsi_volume_job, indicators_sql.RSI_VOLUME_SQL),
    ("scorable_rows", jobs.scorable_rows, dataset_sql.SCORABLE_ROWS_SQL),
    ("chronological_split", jobs.chronological_split, dataset_sql.CHRONOLOGICAL_SPLIT_SQL),
    ("training_set_build", jobs.training_set_build, dataset_sql.TRAINING_SET_SQL),
    ("series_catalog", jobs.series_catalog, dataset_sql.SERIES_CATALOG_SQL),
    ("per_symbol_metrics", jobs.per_symbol_metrics, scoring_sql.PER_SYMBOL_METRICS_SQL),
    ("logloss_gradient", jobs.logloss_gradient, scoring_sql.LOGLOSS_GRADIENT_SQL),
    ("daily_bar_rollup", jobs.daily_bar_rollup, daily_sql.DAILY_BARS_SQL),
    ("dividend_adjusted_close", jobs.dividend_adjusted_close, daily_sql.DIVIDEND_ADJUSTED_SQL),
    ("stored_model_scoring_sql", jobs.stored_model_scoring_sql, stored_models_sql.STORED_MODEL_SCORES_SQL),
    ("stored_model_ranking", jobs.stored_model_ranking, stored_models_sql.MODEL_RANKING_SQL),
    ("threshold_selection", jobs.threshold_selection, stored_models_sql.THRESHOLD_SELECTION_SQL),
    ("signal_backtest", jobs.signal_backtest, stored_models_sql.SIGNAL_BACKTEST_SQL),
    ("feature_relevance", jobs.feature_relevance, distributions_sql.FEATURE_RELEVANCE_SQL),
    ("model_drift", jobs.model_drift, distributions_sql.MODEL_DRIFT_SQL),
    ("series_gaps", jobs.series_gaps, calendar_sql.SERIES_GAPS_SQL),
    ("logreg_l2", jobs.logreg_l2, logistic_sql.LOGREG_L2_SQL),
]
KEYS = ["model_id", "symbol", "bar_time", "trade_date", "split", "label", "term",
        "input", "first_column", "second_column", "last_before"]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, name, job, sql):
    tables = request.getfixturevalue(which)
    got = spark_pdf(job(spark, tables))
    want = duck(tables).execute(sql).fetchdf()
    assert_frames_match(got, want, [k for k in KEYS if k in got.columns], rel=1e-9, abs_=1e-9)


def test_clean_and_quarantine_partition_all_keys(spark, odd_dir):
    bars = read_table(spark, odd_dir, "bars")
    chosen = B.choose_bars(bars)
    keys = bars.select(B.normalise_symbol(F.col("symbol")).alias("symbol"), "bar_time").distinct()
    clean = B.clean_from_chosen(chosen).select("symbol", "bar_time")
    quarantine = B.quarantine_from_chosen(chosen).select("symbol", "bar_time")
    assert clean.join(quarantine, ["symbol", "bar_time"]).count() == 0
    assert clean.unionByName(quarantine).exceptAll(keys).count() == 0
    assert keys.exceptAll(clean.unionByName(quarantine)).count() == 0


def test_choice_ignores_order_and_copies(spark, odd_dir):
    bars = read_table(spark, odd_dir, "bars")
    shuffled = bars.unionByName(bars.limit(500)).orderBy(F.rand(11)).repartition(7)
    a = B.clean_bars(bars)
    b = B.clean_bars(shuffled)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
