"""Declared schemas of the input tables and the project's feature vocabulary.

Every reader in the library applies one of these schemas, so a dirty file can
never silently change a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

BARS = T.StructType([
    T.StructField("bar_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("trade_date", T.DateType()),
    T.StructField("bar_time", T.TimestampType()),
    T.StructField("bar_seconds", T.IntegerType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("revision", T.IntegerType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("remark", T.StringType()),
])

INSTRUMENTS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("lot_size", T.IntegerType()),
    T.StructField("listed_on", T.DateType()),
    T.StructField("delisted_on", T.DateType()),
])

DIVIDENDS = T.StructType([
    T.StructField("dividend_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("ex_date", T.DateType()),
    T.StructField("pay_date", T.DateType()),
    T.StructField("kind", T.StringType()),
    T.StructField("amount", T.DoubleType()),
])

PRICE_CSV_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

TRAINING_LOG_LINES = T.StructType([
    T.StructField("log_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

TRAIN_SETTINGS = T.StructType([
    T.StructField("setting_id", T.LongType()),
    T.StructField("learning_rate", T.DoubleType()),
    T.StructField("epochs", T.IntegerType()),
    T.StructField("l2", T.DoubleType()),
    T.StructField("pos_weight", T.DoubleType()),
    T.StructField("neg_weight", T.DoubleType()),
    T.StructField("bold_driver", T.BooleanType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("warmup_rows", T.IntegerType()),
    T.StructField("horizon_rows", T.IntegerType()),
    T.StructField("train_fraction", T.DoubleType()),
    T.StructField("features", T.ArrayType(T.StringType())),
    T.StructField("scaling", T.StringType()),
])

MODELS = T.StructType([
    T.StructField("model_id", T.LongType()),
    T.StructField("setting_id", T.LongType()),
    T.StructField("method", T.StringType()),
    T.StructField("features", T.ArrayType(T.StringType())),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
    T.StructField("bias", T.DoubleType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("scaling", T.StringType()),
    T.StructField("trained_at", T.TimestampType()),
])

TABLE_SCHEMAS = {
    "bars": BARS,
    "instruments": INSTRUMENTS,
    "dividends": DIVIDENDS,
    "price_csv_lines": PRICE_CSV_LINES,
    "training_log_lines": TRAINING_LOG_LINES,
    "train_settings": TRAIN_SETTINGS,
    "models": MODELS,
}

# Columns of a clean bar, in output order.
CLEAN_BAR_COLUMNS = [
    "symbol", "bar_time", "trade_date", "bar_seconds", "open", "high", "low",
    "close", "adj_close", "volume", "source", "revision", "published_at", "bar_id",
]

# Indicator periods, in rows.
PERIODS = (14, 30, 50, 200)
RETURN_ROWS = 5          # look-back of the price return feature
HORIZON_ROWS = 5         # look-ahead of the forward return and label
WARMUP_ROWS = 200
TRAIN_FRACTION = 0.8

PRICE_RETURN = "5d_close_pct"
VOLUME_CHANGE = "1d_volume_pct"
FORWARD_RETURN = "5d_future_pct"
LABEL = "buyorsell"


def ma_price(n: int) -> str:
    return f"ma{n}_Adj_Close"


def rsi_price(n: int) -> str:
    return f"rsi{n}_Adj_Close"


def ma_volume(n: int) -> str:
    return f"ma{n}_1d_volume_pct"


def rsi_volume(n: int) -> str:
    return f"rsi{n}_Volume"


# The twelve indicators, grouped by period as the feature table lays them out.
INDICATOR_COLUMNS = [c for n in PERIODS for c in (ma_price(n), rsi_price(n), ma_volume(n))]

# Every model input the feature table can offer.
FEATURE_COLUMNS = [PRICE_RETURN, VOLUME_CHANGE] + INDICATOR_COLUMNS

# The five features of the default model, in vector order.
DEFAULT_FEATURES = [PRICE_RETURN, VOLUME_CHANGE, ma_price(200), rsi_price(200), ma_volume(200)]

PRICE_COLUMNS = ["open", "high", "low", "close", "adj_close", "volume"]
