"""Row numbering and windowing of long time series without a per-series task.

A window partitioned by symbol alone sends a whole series to one task. One
instrument may hold a large share of all bars, so the library never does that.
Instead:

* ``number_rows`` gives each row its 1-based position in its series. Rows are
  grouped into buckets that follow the series order (time granules or blocks of
  positions). The bucket sizes are counted, turned into start offsets by a
  two-level running sum over the small count table, and joined back. A row's
  position is then its bucket's offset plus its row number within the bucket.
  No task ever sees more than one bucket of one series.

* ``halo_blocks`` cuts each series into blocks of consecutive positions and
  copies into each block the ``before`` rows preceding it and the ``after`` rows
  following it. Windows partitioned by (series, block) then see every row that
  a frame of ``before`` rows back or an offset of ``after`` rows ahead needs.
  Only the block's own rows are kept afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_GRANULE_SECONDS = 7 * 86400
DEFAULT_BLOCK_ROWS = 16384
DEFAULT_FANOUT = 1024


def time_granule(ts: Column, granule_seconds: int = DEFAULT_GRANULE_SECONDS) -> Column:
    """Index of the fixed-width UTC time granule holding ``ts``."""
    return F.floor(F.unix_micros(ts) / F.lit(granule_seconds * 1_000_000))


def date_granule(d: Column, granule_days: int = 7) -> Column:
    """Index of the fixed-width granule of days holding date ``d``."""
    return F.floor(F.unix_date(d) / F.lit(granule_days))


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[Column | str],
    bucket: Column,
    position: str = "position",
    total: str | None = None,
    fanout: int = DEFAULT_FANOUT,
) -> DataFrame:
    """Add ``position``, the 1-based row number of each row within its series.

    ``bucket`` must never decrease along ``order_cols`` within a series; any
    such bucketing gives the same positions, it only decides the task sizes.
    With ``total`` set, also adds the number of rows of the series.
    """
    keys = list(keys)
    df = df.withColumn("_bucket", bucket)
    counts = (df.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_coarse", F.floor(F.col("_bucket") / F.lit(fanout))))
    before_fine = Window.partitionBy(*keys, "_coarse").orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before_fine", F.coalesce(F.sum("_n").over(before_fine), F.lit(0)))
    coarse = counts.groupBy(*keys, "_coarse").agg(F.sum("_n").alias("_nc"))
    before_coarse = Window.partitionBy(*keys).orderBy("_coarse").rowsBetween(
        Window.unboundedPreceding, -1)
    coarse = coarse.withColumn("_before_coarse",
                               F.coalesce(F.sum("_nc").over(before_coarse), F.lit(0)))
    extra = []
    if total:
        coarse = coarse.withColumn("_total", F.sum("_nc").over(Window.partitionBy(*keys)))
        extra = [F.col("_total").cast("long").alias(total)]
    offsets = counts.join(coarse, keys + ["_coarse"]).select(
        *keys, "_bucket", (F.col("_before_coarse") + F.col("_before_fine")).alias("_offset"), *extra)
    within = Window.partitionBy(*keys, "_bucket").orderBy(*order_cols)
    out = df.join(offsets, keys + ["_bucket"])
    out = out.withColumn(position, (F.col("_offset") + F.row_number().over(within)).cast("long"))
    return out.drop("_bucket", "_offset")


def block_of(position: Column, block_rows: int) -> Column:
    return F.floor((position - F.lit(1)) / F.lit(block_rows))


def halo_blocks(
    df: DataFrame,
    position: str,
    block_rows: int,
    before: int,
    after: int,
    block: str = "_block",
    home: str = "_home",
) -> DataFrame:
    """Assign rows to position blocks, copying neighbours in as halo rows.

    Block j owns positions jB+1 .. (j+1)B and also sees the ``before`` rows
    before and the ``after`` rows after them. So the row at position p goes to
    every block j with ceil((p - after) / B) - 1 <= j <= floor((p - 1 + before) / B).
    Each output row carries ``block`` and ``home`` (True for the block that owns
    the row). A row is copied about (before + after) / B extra times.
    """
    pos = F.col(position)
    own = block_of(pos, block_rows)
    lo = F.greatest(F.ceil((pos - F.lit(after)) / F.lit(block_rows)) - F.lit(1), F.lit(0))
    hi = F.floor((pos - F.lit(1) + F.lit(before)) / F.lit(block_rows))
    return (df.withColumn("_own_block", own)
              .withColumn(block, F.explode(F.sequence(lo.cast("long"), hi.cast("long"))))
              .withColumn(home, F.col(block) == F.col("_own_block"))
              .drop("_own_block"))
