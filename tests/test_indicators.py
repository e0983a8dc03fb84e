"""Hand-worked indicator values, edge cases and the distributed-window laws."""

from __future__ import annotations

import datetime
import math

import pytest
from pyspark.sql import functions as F

from barsignal.operators import indicators as I
from barsignal.operators.series import halo_blocks, number_rows

D0 = datetime.date(2021, 1, 4)


def series(spark, prices, volumes, symbol="AAA", gap_days=3):
    # Calendar gaps between rows are uneven on purpose: frames count rows.
    rows = [(symbol, D0 + datetime.timedelta(days=i * gap_days + (i % 2)), float(p), int(v))
            for i, (p, v) in enumerate(zip(prices, volumes))]
    return spark.createDataFrame(rows, "symbol string, trade_date date, adj_close double, volume bigint")


def features(df, periods=(3,), block_rows=16384, frame_method="sliding"):
    df = df.withColumns({"open": F.lit(1.0), "high": F.lit(1.0), "low": F.lit(1.0),
                         "close": F.lit(1.0)})
    return I.feature_table(df, periods=periods, order="trade_date", block_rows=block_rows,
                           granule=F.floor(F.unix_date("trade_date") / 7),
                           frame_method=frame_method)


def rows_of(df, cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("position").collect()]


def close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= tol


def test_hand_worked_period_3(spark):
    prices = [10, 11, 12, 11, 11, 13, 12, 10]
    volumes = [100, 200, 200, 100, 0, 50, 100, 150]
    got = rows_of(features(series(spark, prices, volumes)),
                  ["5d_close_pct", "1d_volume_pct", "5d_future_pct", "buyorsell",
                   "ma3_Adj_Close", "ma3_1d_volume_pct", "rsi3_Adj_Close"])
    want = [
        (None, None, 0.3, 1, 1.0, None, None),
        (None, 1.0, 0.090909, 1, 0.954545, 1.0, None),
        (None, 0.0, -0.166667, 0, 0.916667, None, None),
        (None, -0.5, None, None, 1.030303, -0.333333, 66.666667),
        (None, -1.0, None, None, 1.030303, 0.5, 50.0),
        (0.3, None, None, None, 0.897436, None, 66.666667),
        (0.090909, 1.0, None, None, 1.0, 0.0, 66.666667),
        (-0.166667, 0.5, None, None, 1.166667, 1.5, 40.0),
    ]
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            assert close(a, b), (g, w)


def test_rsi_edges(spark):
    rising = rows_of(features(series(spark, [1, 2, 3, 4, 5, 6], [1] * 6)), ["rsi3_Adj_Close"])
    assert all(r[0] is None for r in rising)
    flat = rows_of(features(series(spark, [5] * 6, [1] * 6)), ["rsi3_Adj_Close"])
    assert all(r[0] is None for r in flat)
    falling = rows_of(features(series(spark, [6, 5, 4, 3, 2, 1], [1] * 6)), ["rsi3_Adj_Close"])
    assert falling[0][0] is None and all(r[0] == 0.0 for r in falling[1:])


def test_zero_forward_return_is_a_sell(spark):
    got = rows_of(features(series(spark, [10, 11, 12, 13, 14, 10, 9], [1] * 7)),
                  ["5d_future_pct", "buyorsell"])
    assert got[0] == (0.0, 0)


def test_rsi_bounds_and_blocks_match_whole_series(spark):
    import random
    rnd = random.Random(7)
    prices = [100.0]
    for _ in range(400):
        prices.append(max(1.0, prices[-1] + rnd.choice([-2, -1, 0, 0, 1, 2])))
    volumes = [rnd.choice([0, 100, 100, 200, 300]) for _ in prices]
    df = series(spark, prices, volumes).unionByName(series(spark, prices[::-1], volumes, "BBB"))
    whole = features(df, periods=(3, 14, 50), block_rows=100000).orderBy("symbol", "position")
    cols = whole.columns
    a = whole.collect()
    for block_rows, method in ((7, "sliding"), (50, "sliding"), (64, "running"),
                               (333, "sliding"), (100000, "running")):
        b = features(df, periods=(3, 14, 50), block_rows=block_rows,
                     frame_method=method).orderBy("symbol", "position").collect()
        assert len(a) == len(b)
        for ra, rb in zip(a, b):
            for c in cols:
                x, y = ra[c], rb[c]
                if isinstance(x, float) and isinstance(y, float):
                    assert (math.isnan(x) and math.isnan(y)) or abs(x - y) <= 1e-9 * max(1, abs(x))
                else:
                    assert x == y, (c, ra, rb)
    for r in a:
        for n in (3, 14, 50):
            v = r[f"rsi{n}_Adj_Close"]
            assert v is None or 0.0 <= v < 100.0


def test_later_rows_never_change_earlier_features(spark):
    prices = [10, 12, 11, 13, 12, 14, 15, 13, 12, 16, 17, 15]
    volumes = [5, 6, 6, 7, 0, 3, 4, 4, 8, 9, 1, 2]
    full = features(series(spark, prices, volumes)).orderBy("position").collect()
    cut = features(series(spark, prices[:8], volumes[:8])).orderBy("position").collect()
    forward = {"5d_future_pct", "buyorsell"}
    for i, r in enumerate(cut):
        for c in r.asDict():
            if c in forward and i >= len(cut) - 5:
                continue
            assert r[c] == full[i][c] or (isinstance(r[c], float) and abs(r[c] - full[i][c]) < 1e-12)


def test_number_rows_matches_row_number(spark):
    rows = [("S%d" % (i % 3), i * 7 % 101, i) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, t int, v int")
    got = number_rows(df, ["k"], ["t"], F.floor(F.col("t") / 9), fanout=2)
    for r in got.collect():
        expected = sum(1 for k, t, _ in rows if k == r["k"] and t <= r["t"])
        assert r["position"] == expected


@pytest.mark.parametrize("before,after", [(3, 1), (5, 5), (25, 12)])
def test_halo_blocks_cover_neighbours(spark, before, after):
    df = spark.range(1, 41).select(F.col("id").alias("position"))
    out = halo_blocks(df, "position", 10, before, after).collect()
    for blk in range(4):
        got = sorted(r["position"] for r in out if r["_block"] == blk)
        lo, hi = max(1, blk * 10 + 1 - before), min(40, (blk + 1) * 10 + after)
        assert got == list(range(lo, hi + 1))
        assert sorted(r["position"] for r in out if r["_block"] == blk and r["_home"]) == \
            list(range(blk * 10 + 1, blk * 10 + 11))
