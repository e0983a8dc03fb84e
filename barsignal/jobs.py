"""Ready-to-run jobs over a folder of input tables.

Each function takes a SparkSession and the folder holding the Parquet input
tables (``bars.parquet``, ``instruments.parquet``, ...), runs one job of the
library end to end and returns its result as a DataFrame. Jobs that build on
intermediate tables write them under the session's shared checkpoint folder
(see ``barsignal.session``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignal.functions.columns import col
from barsignal.operators import bars as B
from barsignal.operators import calendar as C
from barsignal.operators import daily as DY
from barsignal.operators import dataset as D
from barsignal.operators import indicators as I
from barsignal.plans import backtest as BT
from barsignal.plans import bar_store as BS
from barsignal.plans import distributions as DS
from barsignal.plans import lbfgs as LB
from barsignal.plans import logistic as L
from barsignal.plans import metrics as M
from barsignal.plans import ranking as R
from barsignal.plans import scoring as S
from barsignal.plans import signals as SG
from barsignal.plans import walk_forward as WF
from barsignal.plans.stored_models_sql import SCORE_ROWS
from barsignal.sources import price_csv as PC
from barsignal.sources import training_logs as TL
from barsignal.schemas import (
    DEFAULT_FEATURES, FEATURE_COLUMNS, FORWARD_RETURN, HORIZON_ROWS, LABEL, PERIODS,
    PRICE_RETURN, VOLUME_CHANGE, ma_price, ma_volume, rsi_price, rsi_volume,
)
from barsignal.session import read_table
from barsignal.workspace import Workspace, test_rows, train_rows

# A fixed model for the scoring and evaluation reports.
GIVEN_WEIGHTS = [0.2, -0.1, 0.05, 0.3, -0.2]
GIVEN_BIAS = 0.1

# ----------------------------------------------------------------- bars ----


def bar_ingest_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean bars: the latest valid revision per (symbol, bar_time), written."""
    return Workspace(spark, tables_dir, job="bar_ingest_clean").clean()


def bar_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chosen bar records that fail validation, with the reason."""
    return Workspace(spark, tables_dir, job="bar_quarantine").quarantine()


def bar_upsert_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge monthly arrival batches into a stored clean table; the final table."""
    ws = Workspace(spark, tables_dir, job="bar_upsert_merge")
    store = BS.BarStore(spark, ws.path("bar_store"))
    arrivals = ws.write("arrivals", BS.by_arrival(ws.table("bars")), [BS.ARRIVAL])
    for batch_id, batch, months in BS.arrival_batches(arrivals):
        store.upsert(batch, batch_id, months)
    ws.write("bar_store_quarantine", store.quarantine())
    return store.clean()


def bar_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: raw delivery counts and what cleaning kept or rejected."""
    ws = Workspace(spark, tables_dir, job="bar_quality_report")
    return B.quality_report(ws.table("bars"), ws.chosen())


# ----------------------------------------------------------- indicators ----


def daily_bar_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean bars of any length as one written bar per symbol and trading day."""
    ws = Workspace(spark, tables_dir, job="daily_bar_rollup")
    return ws.write("daily_bars", DY.daily_bars(ws.clean()))


def dividend_adjusted_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean bar with its close adjusted for the dividends paid since."""
    ws = Workspace(spark, tables_dir, job="dividend_adjusted_close")
    return DY.dividend_adjusted(ws.clean(), ws.table("dividends"))


def _features(spark: SparkSession, tables_dir: str, job: str) -> DataFrame:
    ws = Workspace(spark, tables_dir, job=job)
    return ws.features()


def indicator_bank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full feature table of every clean bar, written."""
    return _features(spark, tables_dir, "indicator_bank")


def _feature_plan(spark: SparkSession, tables_dir: str, job: str) -> DataFrame:
    """The feature table as a plan, so that a job computes only the columns it selects."""
    ws = Workspace(spark, tables_dir, job=job)
    return I.feature_table(ws.clean(), block_rows=ws.block_rows)


def price_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _feature_plan(spark, tables_dir, "price_return").select(
        "symbol", "bar_time", col(PRICE_RETURN))


def volume_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _feature_plan(spark, tables_dir, "volume_change").select(
        "symbol", "bar_time", col(VOLUME_CHANGE))


def forward_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _feature_plan(spark, tables_dir, "forward_return").select(
        "symbol", "bar_time", col(FORWARD_RETURN))


def direction_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _feature_plan(spark, tables_dir, "direction_label").select(
        "symbol", "bar_time", col(FORWARD_RETURN), LABEL)


def ma_ratio_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _feature_plan(spark, tables_dir, "ma_ratio_price").select(
        "symbol", "bar_time", *[col(ma_price(n)) for n in PERIODS])


def ma_ratio_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _feature_plan(spark, tables_dir, "ma_ratio_volume").select(
        "symbol", "bar_time", *[col(ma_volume(n)) for n in PERIODS])


def rsi(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _feature_plan(spark, tables_dir, "rsi").select(
        "symbol", "bar_time", *[col(rsi_price(n)) for n in PERIODS])


def gain_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gain and loss parts of each one-row adjusted-close change."""
    ws = Workspace(spark, tables_dir, job="gain_loss")
    return I.gain_loss_table(ws.clean(), block_rows=ws.block_rows)


def rsi_volume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RSI of traded volume for every period."""
    ws = Workspace(spark, tables_dir, job="rsi_volume")
    ft = I.feature_table(ws.clean(), block_rows=ws.block_rows, volume_rsi=True)
    return ft.select("symbol", "bar_time", *[col(rsi_volume(n)) for n in PERIODS])


# -------------------------------------------------------------- dataset ----


def warmup_trim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.warmup_trim(_feature_plan(spark, tables_dir, "warmup_trim"))


def complete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.complete_rows(_features(spark, tables_dir, "complete_rows")).select(
        "symbol", "bar_time", "position")


def scorable_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = D.scorable_rows(_features(spark, tables_dir, "scorable_rows"))
    return rows.select("symbol", "bar_time", LABEL, *[col(c) for c in FEATURE_COLUMNS])


def feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.feature_matrix(D.complete_rows(_features(spark, tables_dir, "feature_matrix")))


def chronological_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = Workspace(spark, tables_dir, job="chronological_split")
    return ws.split(ws.features()).select("symbol", "bar_time", "split_position", "split")


def row_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    fm = D.feature_matrix(D.complete_rows(_features(spark, tables_dir, "row_zscore")))
    return D.row_zscore(fm)


def _examples(spark: SparkSession, tables_dir: str, job: str) -> tuple[Workspace, DataFrame]:
    ws = Workspace(spark, tables_dir, job=job)
    return ws, ws.examples(ws.features())


def training_set_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled train and test examples, written partitioned by split."""
    return _examples(spark, tables_dir, "training_set_build")[1].select(
        "symbol", "bar_time", "split", "label", "features")


def label_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.label_balance(_examples(spark, tables_dir, "label_balance")[1])


def feature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    fm = D.feature_matrix(D.complete_rows(_features(spark, tables_dir, "feature_quantiles")))
    return D.feature_quantiles(fm)


def series_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = Workspace(spark, tables_dir, job="series_catalog")
    return D.series_catalog(ws.clean(), D.complete_rows(ws.features()), ws.table("instruments"))


def series_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trading days missing from each series, which silently stretch its row-counted returns."""
    ws = Workspace(spark, tables_dir, job="series_gaps")
    return C.series_gaps(ws.write("symbol_days", C.symbol_days(ws.table("bars"), ws.clean(), ws.table("instruments"))))


# ------------------------------------------------------------ gradients ----


def logloss_gradient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loss and gradient of the given model over all train rows, lambda 0.1."""
    _, ex = _examples(spark, tables_dir, "logloss_gradient")
    ev = L.evaluate(train_rows(ex), len(GIVEN_WEIGHTS), GIVEN_WEIGHTS, GIVEN_BIAS, l2=0.1)
    return L.gradient_frame(spark, ev)


def weighted_logloss_gradient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class-weighted loss and gradient (2 for buys, 1 for sells) over all train rows."""
    _, ex = _examples(spark, tables_dir, "weighted_logloss_gradient")
    ev = L.evaluate(train_rows(ex), len(GIVEN_WEIGHTS), GIVEN_WEIGHTS, GIVEN_BIAS, l2=0.0,
                    pos_weight=2.0, neg_weight=1.0)
    return L.gradient_frame(spark, ev)


def _fixed_rate_fit(spark, tables_dir, job, **kw) -> DataFrame:
    ws, ex = _examples(spark, tables_dir, job)
    cfg = L.TrainConfig(learning_rate=0.1, epochs=20, **kw)
    fit = SG.train_on(ex, len(DEFAULT_FEATURES), cfg)
    return L.terms_frame(spark, DEFAULT_FEATURES, fit.weights, fit.bias)


def logreg_gd(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fixed_rate_fit(spark, tables_dir, "logreg_gd")


def logreg_l2(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fixed_rate_fit(spark, tables_dir, "logreg_l2", l2=0.1)


def logreg_weighted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fixed_rate_fit(spark, tables_dir, "logreg_weighted", pos_weight=2.0, neg_weight=1.0)


def _default_fit(spark: SparkSession, tables_dir: str, job: str):
    ws, ex = _examples(spark, tables_dir, job)
    return ws, SG.train_on(ex, len(DEFAULT_FEATURES), L.DEFAULT_CONFIG)


def logreg_bold_driver(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, fit = _default_fit(spark, tables_dir, "logreg_bold_driver")
    return L.terms_frame(spark, DEFAULT_FEATURES, fit.weights, fit.bias)


def logreg_early_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, fit = _default_fit(spark, tables_dir, "logreg_early_stop")
    return L.stop_frame(spark, fit)


def training_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws, fit = _default_fit(spark, tables_dir, "training_history")
    return ws.write("training_history", L.history_frame(spark, fit))


# -------------------------------------------------------------- scoring ----


def _given_predictions(spark: SparkSession, tables_dir: str, job: str) -> DataFrame:
    _, ex = _examples(spark, tables_dir, job)
    scored = S.predict_probability(ex, GIVEN_WEIGHTS, GIVEN_BIAS)
    return S.predict_label(scored, 0.5)


def predict_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _given_predictions(spark, tables_dir, "predict_probability").select(
        "symbol", "bar_time", "split", "label", "probability")


def predict_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _given_predictions(spark, tables_dir, "predict_label").select(
        "symbol", "bar_time", "split", "label", "probability", "prediction")


def _given_test(spark, tables_dir, job) -> DataFrame:
    return test_rows(_given_predictions(spark, tables_dir, job))


def confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.confusion_counts(_given_test(spark, tables_dir, "confusion_counts"))


def precision_recall_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.precision_recall_f1(_given_test(spark, tables_dir, "precision_recall_f1"))


def per_label_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.per_label_metrics(_given_test(spark, tables_dir, "per_label_metrics"))


def per_symbol_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.grouped_evaluation(_given_test(spark, tables_dir, "per_symbol_metrics"), ["symbol"])


def _stored_model_scores(ws: Workspace) -> DataFrame:
    valid, rejected = S.split_models(ws.table("models"))
    ws.write("rejected_models", rejected)
    # Read once only, so the feature table is not written first.
    return S.stored_model_scores(D.scorable_rows(I.feature_table(ws.clean(), block_rows=ws.block_rows)), valid)


def stored_model_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid stored model applied to every scorable bar; scores written."""
    ws = Workspace(spark, tables_dir, job="stored_model_scoring")
    return ws.write("scores", _stored_model_scores(ws))


def stored_model_scoring_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scores of ``stored_model_scoring``, and what they come from, by one SQL statement."""
    ws = Workspace(spark, tables_dir, job="stored_model_scoring_sql")
    return spark.sql(SCORE_ROWS, scorable_rows=D.scorable_rows(ws.features()), models=ws.table("models"))


def latest_signal_per_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored model's newest signal per symbol; older scores are never written."""
    return S.latest_signals(_stored_model_scores(
        Workspace(spark, tables_dir, job="latest_signal_per_symbol")))


def _labelled_scores(ws: Workspace, rows: DataFrame, *more: str) -> DataFrame:
    """Valid stored models' scores of the scorable rows with a label, and further columns."""
    valid, _ = S.split_models(ws.table("models"))
    labelled = D.scorable_rows(rows).filter(F.col(LABEL).isNotNull()).withColumn("label", F.col(LABEL))
    return S.stored_model_scores(labelled, valid, ["label", *more], with_score=True)


def stored_model_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each stored model separates buys from sells over all labelled bars."""
    ws = Workspace(spark, tables_dir, job="stored_model_ranking")
    return R.rank_models(ws, _labelled_scores(ws, ws.features()))


def threshold_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored model's best buy threshold on older bars, tested on newer ones."""
    ws = Workspace(spark, tables_dir, job="threshold_selection")
    split = ws.split(ws.features()).select("position", "split", LABEL, *[col(c) for c in D.SCORABLE_COLUMNS])
    return R.choose_thresholds(ws, _labelled_scores(ws, ws.write("split_rows", split, ["split"]), "split"))


def signal_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What following each stored model's signals in each series would have earned."""
    ws = Workspace(spark, tables_dir, job="signal_backtest")
    valid, _ = S.split_models(ws.table("models"))
    rows = (D.scorable_rows(ws.features()).filter(F.col("position") % HORIZON_ROWS == 0)
            .withColumn("forward_return", col(FORWARD_RETURN)).filter(F.col("forward_return").isNotNull()))
    return BT.follow_signals(S.stored_model_scores(rows, valid, ["symbol", "position", "forward_return"]), ws.block_rows)


def feature_relevance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which model inputs go with the buy label, and which repeat each other, over the train rows."""
    ws = Workspace(spark, tables_dir, job="feature_relevance")
    return DS.feature_relevance(ws, train_rows(ws.split(ws.features())))


def model_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each stored model's inputs and scores have moved since it was trained."""
    ws = Workspace(spark, tables_dir, job="model_drift")
    valid, _ = S.split_models(ws.table("models").withColumn("trained_micros", F.unix_micros("trained_at")))
    return DS.model_drift(ws, D.scorable_rows(ws.features()), valid)


# ---------------------------------------------------------- whole jobs ----


def buy_sell_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw bars to default-model buy/sell predictions for the test period."""
    ws = Workspace(spark, tables_dir, job="buy_sell_signals")
    return SG.buy_sell_signals(ws).predictions


def buy_sell_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = Workspace(spark, tables_dir, job="buy_sell_metrics")
    return SG.buy_sell_signals(ws).metrics


def buy_sell_one_series(spark: SparkSession, tables_dir: str, symbol: str = "QIDX") -> DataFrame:
    """The whole job on one instrument's clean bars alone."""
    ws = Workspace(spark, tables_dir, job="buy_sell_one_series")
    own = ws.table("bars").filter(B.normalise_symbol(F.col("symbol")) == F.lit(symbol))
    clean = B.clean_from_chosen(ws.chosen(own))
    return SG.buy_sell_signals(ws, clean=clean, tag="_one").predictions


def buy_sell_per_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws, ex = _examples(spark, tables_dir, "buy_sell_per_symbol")
    return SG.per_symbol_models(ws, ex)


def walk_forward_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default model trained anew before every calendar year and tested on that year."""
    ws = Workspace(spark, tables_dir, job="walk_forward_evaluation")
    return WF.evaluate_years(ws, ws.features())


def logreg_lbfgs(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, ex = _examples(spark, tables_dir, "logreg_lbfgs")
    w = LB.fit_lbfgs(train_rows(ex))
    return L.terms_frame(spark, DEFAULT_FEATURES, w, None)


def lbfgs_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, ex = _examples(spark, tables_dir, "lbfgs_predict")
    w = LB.fit_lbfgs(train_rows(ex))
    return LB.lbfgs_predict(test_rows(ex), w).select("symbol", "bar_time", "label", "prediction")


def model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gradient descent and L-BFGS evaluated on the same test rows."""
    ws = Workspace(spark, tables_dir, job="model_comparison")
    run = SG.buy_sell_signals(ws)
    w = LB.fit_lbfgs(train_rows(run.examples))
    lb = LB.lbfgs_predict(test_rows(run.examples), w)
    gd = run.metrics.select(F.lit("gradient_descent").alias("model"), "*")
    lbm = M.evaluation_row(lb).select(F.lit("lbfgs").alias("model"), "*")
    return gd.unionByName(lbm)



def hyperparameter_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One model per valid stored training setting, with its test metrics."""
    ws = Workspace(spark, tables_dir, job="hyperparameter_sweep")
    return SG.hyperparameter_sweep(ws, ws.table("train_settings"))


# ------------------------------------------------------------ CSV input ----


def _csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "price_csv_lines")


def _csv_prices(ws: Workspace) -> DataFrame:
    """Price rows of the CSV lines, which are parsed once; rejected lines are written."""
    parsed = ws.write("csv_parsed", PC.parse_lines(ws.table("price_csv_lines")))
    ws.write("csv_rejects", PC.rejected_lines(parsed))
    return PC.price_rows(parsed)


def price_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed daily price rows of the vendor CSV lines; rejected lines are written."""
    return _csv_prices(Workspace(spark, tables_dir, job="price_csv_scan"))


def price_csv_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PC.price_csv_rejects(_csv_lines(spark, tables_dir))


def csv_daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PC.csv_daily_series(PC.price_csv_scan(_csv_lines(spark, tables_dir)))


def csv_buy_sell_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole job from vendor CSV exports to test-period predictions."""
    ws = Workspace(spark, tables_dir, job="csv_buy_sell_signals")
    daily = ws.write("csv_daily_series", PC.csv_daily_series(_csv_prices(ws)))
    feats = ws.write("csv_features", I.feature_table(
        daily, order="trade_date", granule=PC.csv_granule(F.col("trade_date")),
        block_rows=ws.block_rows))
    run = SG.signals_from_features(ws, feats, order="trade_date", tag="_csv")
    return run.predictions


# -------------------------------------------------------- training logs ----


def _log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "training_log_lines")


def training_log_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TL.training_log_scan(_log_lines(spark, tables_dir))


def training_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TL.training_curve(TL.training_log_scan(_log_lines(spark, tables_dir)))


def run_log_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _log_lines(spark, tables_dir)
    return TL.run_log_summary(lines, TL.training_log_scan(lines))


def models_from_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model each logged training run ended with; the models are written."""
    ws = Workspace(spark, tables_dir, job="models_from_logs")
    return ws.write("logged_models", TL.final_models(ws.table("training_log_lines")))
