"""From the feature table to labelled train and test examples.

Order matters and is kept on purpose: indicators and labels are computed on
the full series, then the warm-up is trimmed, then incomplete rows dropped,
then each series' usable rows are split in time order and finally scaled.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignal.functions.columns import col, is_missing, row_mean, row_std, scaled_array
from barsignal.operators.series import DEFAULT_BLOCK_ROWS, block_of, number_rows
from barsignal.schemas import (
    DEFAULT_FEATURES, FEATURE_COLUMNS, FORWARD_RETURN, LABEL, PRICE_COLUMNS, TRAIN_FRACTION,
    WARMUP_ROWS,
)

# Columns that must be present for a row to be usable for training.
COMPLETE_COLUMNS = PRICE_COLUMNS + FEATURE_COLUMNS[:2] + [FORWARD_RETURN, LABEL] + FEATURE_COLUMNS[2:]
# Columns a stored model may need to score a row (its label may be unknown).
SCORABLE_COLUMNS = PRICE_COLUMNS + FEATURE_COLUMNS

TRAIN, TEST = "train", "test"


def none_missing(columns: Sequence[str]):
    cond = F.lit(True)
    for c in columns:
        cond = cond & ~is_missing(col(c))
    return cond


def past_warmup(features: DataFrame, warmup: int = WARMUP_ROWS) -> DataFrame:
    """Rows whose position in the full clean series is above ``warmup``."""
    return features.filter(F.col("position") > F.lit(warmup))


def warmup_trim(features: DataFrame, warmup: int = WARMUP_ROWS) -> DataFrame:
    return past_warmup(features, warmup).select("symbol", "bar_time", "position")


def complete_rows(features: DataFrame, warmup: int = WARMUP_ROWS,
                  required: Sequence[str] = COMPLETE_COLUMNS) -> DataFrame:
    """Usable rows: past the warm-up with no NULL or NaN in any required column.

    Keeps every feature-table column, so later steps need no join back.
    """
    return past_warmup(features, warmup).filter(none_missing(required))


def scorable_rows(features: DataFrame, warmup: int = WARMUP_ROWS) -> DataFrame:
    """Rows a model can score now: all inputs present, label possibly unknown."""
    return past_warmup(features, warmup).filter(none_missing(SCORABLE_COLUMNS))


def feature_matrix(usable: DataFrame, features: Sequence[str] = DEFAULT_FEATURES,
                   order: str = "bar_time") -> DataFrame:
    return usable.select("symbol", order, *[col(c) for c in features],
                         F.col(LABEL).alias("label"))


def train_condition(k, n, fraction: float):
    """k < fraction * n, in exact integer arithmetic."""
    frac = Fraction(fraction).limit_denominator(1_000_000)
    return (k * F.lit(frac.denominator)) < (n * F.lit(frac.numerator))


def chronological_split(usable: DataFrame, train_fraction: float = TRAIN_FRACTION,
                        block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Number each series' usable rows 1..N in time order and split them.

    Row k is 'train' when k < train_fraction * N, else 'test'. The numbering is
    distributed by blocks of positions, like the feature windows.
    """
    numbered = number_rows(usable, ["symbol"], ["position"],
                           block_of(F.col("position"), block_rows),
                           position="split_position", total="series_usable")
    split = F.when(train_condition(F.col("split_position"), F.col("series_usable"),
                                   train_fraction), F.lit(TRAIN)).otherwise(F.lit(TEST))
    return numbered.withColumn("split", split).drop("series_usable")


def with_row_zscore(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    """Add ``out``: the row's feature vector scaled by its own mean and deviation."""
    values = [col(c) for c in features]
    df = df.withColumn("_mu", row_mean(values))
    df = df.withColumn("_sd", row_std(values, F.col("_mu")))
    return df.withColumn(out, scaled_array(values, F.col("_mu"), F.col("_sd"))).drop("_mu", "_sd")


def with_raw_vector(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    """Add ``out``: the unscaled feature vector as array<double>."""
    return df.withColumn(out, F.array(*[col(c).cast("double") for c in features]))


def row_zscore(fm: DataFrame, features: Sequence[str] = DEFAULT_FEATURES) -> DataFrame:
    return with_row_zscore(fm, features).select("symbol", "bar_time", "features")


def training_examples(split: DataFrame, features: Sequence[str] = DEFAULT_FEATURES,
                      scaling: str = "row_zscore", order: str = "bar_time") -> DataFrame:
    """Labelled examples: symbol, bar_time, split, label and feature vector.

    Rows whose scaled vector is NULL are left out after the split is assigned.
    """
    if scaling == "row_zscore":
        df = with_row_zscore(split, features)
    elif scaling == "none":
        df = with_raw_vector(split, features)
    else:
        raise ValueError(f"unknown scaling {scaling!r}")
    return (df.filter(F.col("features").isNotNull())
              .select("symbol", order, "split", F.col(LABEL).cast("int").alias("label"),
                      "features"))


def label_balance(examples: DataFrame) -> DataFrame:
    return (examples.groupBy("symbol", "split")
            .agg(F.count(F.lit(1)).cast("long").alias("row_count"),
                 F.count_if(F.col("label") == 1).cast("long").alias("buys"))
            .withColumn("buy_share", F.col("buys") / F.col("row_count")))


QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def feature_quantiles(fm: DataFrame, features: Sequence[str] = DEFAULT_FEATURES,
                      quantiles: Sequence[float] = QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of each feature over all rows (one sketch per feature).

    With ``accuracy`` 10000 the rank error is at most N / 10000.
    """
    pairs = ", ".join(f"'{c}', `{c}`" for c in features)
    long = fm.selectExpr(f"stack({len(features)}, {pairs}) AS (feature, value)")
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    sketch = long.groupBy("feature").agg(
        F.percentile_approx("value", qs, accuracy).alias("values"))
    return (sketch.select("feature", F.arrays_zip(qs.alias("quantile"), F.col("values").alias("value"))
                          .alias("z"))
            .select("feature", F.explode("z").alias("z"))
            .select("feature", F.col("z.quantile").alias("quantile"), F.col("z.value").alias("value")))


def series_catalog(clean: DataFrame, usable: DataFrame, instruments: DataFrame,
                   train_fraction: float = TRAIN_FRACTION) -> DataFrame:
    """One row per clean series: span, length, usable rows, split sizes, exchange.

    The split sizes follow from the number of usable rows alone: of rows 1..N, those
    below ``train_fraction`` * N train.
    """
    frac = Fraction(train_fraction).limit_denominator(1_000_000)
    spans = clean.groupBy("symbol").agg(
        F.min("bar_time").alias("first_bar"), F.max("bar_time").alias("last_bar"),
        F.count(F.lit(1)).cast("long").alias("bars"),
        F.min("bar_seconds").alias("bar_seconds"))
    sizes = usable.groupBy("symbol").agg(F.count(F.lit(1)).cast("long").alias("usable"))
    sizes = sizes.withColumn("train_rows", F.expr(
        f"(usable * {frac.numerator} - 1) div {frac.denominator}"))
    sizes = sizes.withColumn("test_rows", F.col("usable") - F.col("train_rows"))
    venues = instruments.select("symbol", "exchange")
    out = spans.join(sizes, "symbol", "left").join(venues, "symbol", "left")
    return out.select(
        "symbol", "first_bar", "last_bar", "bars",
        F.coalesce("usable", F.lit(0)).cast("long").alias("usable"),
        F.coalesce("train_rows", F.lit(0)).cast("long").alias("train_rows"),
        F.coalesce("test_rows", F.lit(0)).cast("long").alias("test_rows"),
        F.col("bar_seconds").cast("int").alias("bar_seconds"), "exchange")
