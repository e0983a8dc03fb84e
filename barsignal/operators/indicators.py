"""Returns, labels, moving-average ratios and RSI over many series at once.

Time is counted in rows: "5 rows back" is the fifth earlier bar of the same
series, whatever the calendar gap. Every frame is ``rowsBetween(-(n-1), 0)``,
shorter at the start of a series, and every mean skips NULLs.

All indicators come from two window layers over one partitioning of the data:
offsets (lag / lead) first, then frames. Windows run per (series, block of
positions) with halo rows, never per whole series (see ``series``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsignal.functions.columns import (
    direction, negative_part, positive_part, relative_change, rsi_from_means, safe_ratio,
)
from barsignal.operators.series import (
    DEFAULT_BLOCK_ROWS, halo_blocks, number_rows, time_granule,
)
from barsignal.schemas import (
    FORWARD_RETURN, HORIZON_ROWS, LABEL, PERIODS, PRICE_RETURN, RETURN_ROWS, VOLUME_CHANGE,
    ma_price, ma_volume, rsi_price, rsi_volume,
)

BAR_CARRY = ["trade_date", "open", "high", "low", "close", "adj_close", "volume"]


def feature_columns_for(periods: Sequence[int], volume_rsi: bool = False) -> list[str]:
    cols = [PRICE_RETURN, VOLUME_CHANGE, FORWARD_RETURN, LABEL]
    for n in periods:
        cols += [ma_price(n), rsi_price(n), ma_volume(n)]
    if volume_rsi:
        cols += [rsi_volume(n) for n in periods]
    return cols


def add_indicators(
    numbered: DataFrame,
    keys: Sequence[str],
    position: str = "position",
    price: str = "adj_close",
    volume: str = "volume",
    periods: Sequence[int] = PERIODS,
    return_rows: int = RETURN_ROWS,
    horizon: int = HORIZON_ROWS,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    volume_rsi: bool = False,
    frame_method: str = "sliding",
) -> DataFrame:
    """Add every indicator column to series rows that already carry ``position``.

    ``frame_method`` 'sliding' evaluates each trailing mean over its row frame
    (exact); 'running' derives it from running sums (far less work per row for
    long frames, about 1e-9 relative error on means close to 0).
    """
    keys = list(keys)
    before = max(max(periods), return_rows, 1)
    blocks = halo_blocks(numbered, position, block_rows, before=before, after=horizon)
    w = Window.partitionBy(*keys, "_block").orderBy(position)
    a, v = F.col(price), F.col(volume)

    step = {
        PRICE_RETURN: relative_change(a, F.lag(a, return_rows).over(w)),
        VOLUME_CHANGE: relative_change(v, F.lag(v, 1).over(w)),
        FORWARD_RETURN: relative_change(F.lead(a, horizon).over(w), a),
        "_d": a.cast("double") - F.lag(a, 1).over(w).cast("double"),
    }
    if volume_rsi:
        step["_dv"] = v.cast("double") - F.lag(v, 1).over(w).cast("double")
    df = blocks.withColumns(step)
    parts = {
        LABEL: direction(F.col(FORWARD_RETURN)),
        "_gain": positive_part(F.col("_d")),
        "_loss": negative_part(F.col("_d")),
    }
    if volume_rsi:
        parts["_gain_v"] = positive_part(F.col("_dv"))
        parts["_loss_v"] = negative_part(F.col("_dv"))
    df = df.withColumns(parts)

    vp = F.col(f"`{VOLUME_CHANGE}`")
    inputs = {"a": a, "vp": vp, "g": F.col("_gain"), "l": F.col("_loss")}
    if volume_rsi:
        inputs.update({"gv": F.col("_gain_v"), "lv": F.col("_loss_v")})
    if frame_method == "sliding":
        # A long frame that a shorter period divides is put together from that
        # period's sums and counts some rows back, instead of adding every row again.
        part_of = {n: max((p for p in periods if p < n and n % p == 0), default=n) for n in periods}
        shared = {p for n, p in part_of.items() if p < n}
        part_of |= {p: p for p in shared}
        sums = {}
        for p in shared:
            frame = w.rowsBetween(-(p - 1), 0)
            for k, x in inputs.items():
                sums[f"_s_{k}_{p}"] = F.coalesce(F.sum(x).over(frame), F.lit(0.0))
                sums[f"_c_{k}_{p}"] = F.count(x).over(frame)
        df = df.withColumns(sums)
        helpers_extra = list(sums)

        def mean(k: str, n: int) -> Column:
            p = part_of[n]
            if p not in shared:
                return F.avg(inputs[k]).over(w.rowsBetween(-(n - 1), 0))
            total, count = F.col(f"_s_{k}_{p}"), F.col(f"_c_{k}_{p}")
            for back in range(p, n, p):
                total = total + F.coalesce(F.lag(f"_s_{k}_{p}", back).over(w), F.lit(0.0))
                count = count + F.coalesce(F.lag(f"_c_{k}_{p}", back).over(w), F.lit(0))
            return F.try_divide(total, count.cast("double"))
    elif frame_method == "running":
        # Mean over the last n rows as (S_t - S_{t-n}) / (C_t - C_{t-n}), with S
        # and C the running sum and count of non-NULL values in the block: O(1)
        # per row and period instead of re-adding the frame. A kept row's frame
        # never starts before its block (blocks carry ``before`` >= n rows of
        # history or start the series). Differences of block-long sums lose a
        # few digits: about 1e-9 relative on means close to 0.
        running = w.rowsBetween(Window.unboundedPreceding, 0)
        sums = {}
        for k, x in inputs.items():
            sums[f"_s_{k}"] = F.coalesce(F.sum(x).over(running), F.lit(0.0))
            sums[f"_c_{k}"] = F.count(x).over(running)
        df = df.withColumns(sums)
        helpers_extra = list(sums)

        def mean(k: str, n: int) -> Column:
            s_back = F.coalesce(F.lag(f"_s_{k}", n).over(w), F.lit(0.0))
            c_back = F.coalesce(F.lag(f"_c_{k}", n).over(w), F.lit(0))
            return F.try_divide(F.col(f"_s_{k}") - s_back,
                                (F.col(f"_c_{k}") - c_back).cast("double"))
    else:
        raise ValueError(f"unknown frame method {frame_method!r}")

    frames: dict[str, Column] = {}
    for n in periods:
        frames[ma_price(n)] = safe_ratio(mean("a", n), a)
        frames[rsi_price(n)] = rsi_from_means(mean("g", n), mean("l", n))
        frames[ma_volume(n)] = safe_ratio(mean("vp", n), vp)
        if volume_rsi:
            frames[rsi_volume(n)] = rsi_from_means(mean("gv", n), mean("lv", n))
    df = df.withColumns(frames).drop(*helpers_extra)
    helpers = ["_d", "_gain", "_loss", "_dv", "_gain_v", "_loss_v", "_block", "_home"]
    return df.filter(F.col("_home")).drop(*[h for h in helpers if h in df.columns])


def feature_table(
    clean: DataFrame,
    periods: Sequence[int] = PERIODS,
    return_rows: int = RETURN_ROWS,
    horizon: int = HORIZON_ROWS,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    granule: Column | None = None,
    volume_rsi: bool = False,
    order: str = "bar_time",
    frame_method: str = "sliding",
) -> DataFrame:
    """The feature table of a set of series: one row per bar with position and indicators.

    Each symbol is one series ordered by ``order`` (bar_time for clean bars,
    trade_date for daily CSV series). Columns: symbol, the order column,
    trade_date (for bars), position, prices and volume, then returns, label and
    the indicators for each period.
    """
    numbered = number_series(clean, order, granule)
    return finish_features(numbered, periods, return_rows, horizon, block_rows, volume_rsi, order,
                           frame_method)


def number_series(clean: DataFrame, order: str = "bar_time",
                  granule: Column | None = None) -> DataFrame:
    """Series rows with their 1-based ``position``, numbered without a per-series task."""
    bucket = granule if granule is not None else time_granule(F.col(order))
    carry = [c for c in BAR_CARRY if c != order]
    base = clean.select("symbol", order, *carry)
    return number_rows(base, ["symbol"], [order], bucket)


def finish_features(numbered: DataFrame, periods: Sequence[int] = PERIODS,
                    return_rows: int = RETURN_ROWS, horizon: int = HORIZON_ROWS,
                    block_rows: int = DEFAULT_BLOCK_ROWS, volume_rsi: bool = False,
                    order: str = "bar_time", frame_method: str = "sliding") -> DataFrame:
    """Indicators of numbered series rows, in the feature table's column order."""
    carry = [c for c in BAR_CARRY if c != order]
    feats = add_indicators(numbered, ["symbol"], periods=periods, return_rows=return_rows,
                           horizon=horizon, block_rows=block_rows, volume_rsi=volume_rsi,
                           frame_method=frame_method)
    names = feature_columns_for(periods, volume_rsi)
    head = ["symbol", order] + (["trade_date"] if "trade_date" in carry else [])
    return feats.select(*head, "position", *[c for c in carry if c != "trade_date"],
                        *[F.col(f"`{c}`") for c in names])


def gain_loss_table(clean: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS,
                    price: str = "adj_close") -> DataFrame:
    """Gain and loss parts of each one-row price change: symbol, bar_time, gain, loss.

    gain is the change when positive, else 0; loss is the change when negative,
    else 0 (so never positive). Both are NULL on the first row of a series.
    """
    base = clean.select("symbol", "bar_time", price)
    numbered = number_rows(base, ["symbol"], ["bar_time"], time_granule(F.col("bar_time")))
    blocks = halo_blocks(numbered, "position", block_rows, before=1, after=0)
    w = Window.partitionBy("symbol", "_block").orderBy("position")
    a = F.col(price)
    d = a.cast("double") - F.lag(a, 1).over(w).cast("double")
    out = blocks.withColumn("_d", d).filter(F.col("_home"))
    return out.select("symbol", "bar_time", positive_part(F.col("_d")).alias("gain"),
                      negative_part(F.col("_d")).alias("loss"))
