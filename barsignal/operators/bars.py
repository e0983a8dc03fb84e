"""Bar ingestion: pick the latest good revision of every bar, quarantine the rest.

Vendors deliver bars more than once, correct them later with higher revisions
and sometimes send junk. For every (symbol, bar_time) the ingestion picks one
record: the highest revision, then the latest arrival, then the highest record
id. That record is either kept (the clean series) or quarantined with a reason.
An earlier revision never stands in for a rejected later one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsignal.functions.columns import is_missing
from barsignal.schemas import CLEAN_BAR_COLUMNS

KEPT = "kept"
QUARANTINED = "quarantined"


def normalise_symbol(symbol: Column) -> Column:
    """Trim surrounding white space and upper-case a vendor ticker."""
    return F.upper(F.regexp_replace(symbol, r"^\s+|\s+$", ""))


def rejection_reason(adj_close: Column, volume: Column) -> Column:
    """'bad_adj_close', 'bad_volume' or NULL for a bar that passes validation."""
    return (F.when(is_missing(adj_close) | (adj_close <= 0), F.lit("bad_adj_close"))
             .when(volume.isNull() | (volume < 0), F.lit("bad_volume")))


def choose_bars(bars: DataFrame) -> DataFrame:
    """One row per normalised (symbol, bar_time): the chosen record and its fate.

    Adds ``reason`` (NULL when kept) and ``status`` ('kept' or 'quarantined').
    The choice depends neither on row order nor on how often a record arrived.
    """
    cols = [c for c in CLEAN_BAR_COLUMNS if c != "symbol"]
    b = bars.select(normalise_symbol(F.col("symbol")).alias("symbol"), *cols)
    latest = Window.partitionBy("symbol", "bar_time").orderBy(
        F.col("revision").desc(), F.col("published_at").desc(), F.col("bar_id").desc())
    chosen = (b.withColumn("_rank", F.row_number().over(latest))
               .filter(F.col("_rank") == 1).drop("_rank"))
    reason = rejection_reason(F.col("adj_close"), F.col("volume"))
    return (chosen.withColumn("reason", reason)
                  .withColumn("status", F.when(F.col("reason").isNull(), F.lit(KEPT))
                                         .otherwise(F.lit(QUARANTINED))))


def clean_from_chosen(chosen: DataFrame) -> DataFrame:
    return chosen.filter(F.col("status") == KEPT).select(*CLEAN_BAR_COLUMNS)


def quarantine_from_chosen(chosen: DataFrame) -> DataFrame:
    return (chosen.filter(F.col("status") == QUARANTINED)
                  .select("bar_id", "symbol", "bar_time", "reason"))


def clean_bars(bars: DataFrame) -> DataFrame:
    """The clean series: one valid chosen record per (symbol, bar_time)."""
    return clean_from_chosen(choose_bars(bars))


def quarantined_bars(bars: DataFrame) -> DataFrame:
    """The chosen records that fail validation, with the reason."""
    return quarantine_from_chosen(choose_bars(bars))


def quality_report(bars: DataFrame, chosen: DataFrame) -> DataFrame:
    """Per symbol: how dirty the raw deliveries are, and what cleaning kept.

    Copies of a record are collapsed first (one row per record id), so every
    "distinct record" count is a plain sum over that small table.
    """
    day_micros = 86400 * 1_000_000
    records = (bars.select(normalise_symbol(F.col("symbol")).alias("symbol"),
                           F.col("symbol").alias("spelling"), "bar_id", "revision",
                           "volume", "bar_time", "published_at")
               .groupBy("symbol", "bar_id")
               .agg(F.count(F.lit(1)).alias("copies"),
                    F.first("spelling").alias("spelling"),
                    F.first("revision").alias("revision"),
                    F.first("volume").alias("volume"),
                    F.first("bar_time").alias("bar_time"),
                    F.first("published_at").alias("published_at")))
    late = (F.unix_micros("published_at") - F.unix_micros("bar_time")) > F.lit(day_micros)
    raw = records.groupBy("symbol").agg(
        F.sum("copies").cast("long").alias("row_count"),
        F.count(F.lit(1)).cast("long").alias("records"),
        F.countDistinct("spelling").cast("long").alias("spellings"),
        F.count_if(F.col("revision") > 0).cast("long").alias("corrections"),
        F.count_if(F.col("volume") == 0).cast("long").alias("zero_volume"),
        F.count_if(late).cast("long").alias("late"),
    )
    fate = chosen.groupBy("symbol").agg(
        F.count(F.lit(1)).cast("long").alias("bars"),
        F.count_if(F.col("status") == KEPT).cast("long").alias("kept"),
        F.count_if(F.col("status") == QUARANTINED).cast("long").alias("quarantined"),
    )
    return (raw.join(fate, "symbol", "left")
               .select("symbol", "row_count", "records", "spellings", "corrections",
                       F.coalesce("bars", F.lit(0)).cast("long").alias("bars"),
                       F.coalesce("kept", F.lit(0)).cast("long").alias("kept"),
                       F.coalesce("quarantined", F.lit(0)).cast("long").alias("quarantined"),
                       "zero_volume", "late"))
