"""Reference SQL (DuckDB dialect) for the per-series indicators over ``bars``.

Plain whole-series windows: the statement every distributed plan in
``indicators`` must agree with.
"""

from barsignal.operators.bars_sql import CHOSEN_BARS_CTE

PERIODS = (14, 30, 50, 200)


def _frames() -> str:
    return ",\n".join(
        f"f{n} AS (PARTITION BY symbol ORDER BY bar_time ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
        for n in PERIODS)


def _indicator_select() -> str:
    cols = []
    for n in PERIODS:
        cols.append(f'avg(adj_close) OVER f{n} / NULLIF(adj_close, 0) AS "ma{n}_Adj_Close"')
        cols.append(f'100 - 100 / (1 + abs(avg(gain) OVER f{n} / NULLIF(avg(loss) OVER f{n}, 0))) '
                    f'AS "rsi{n}_Adj_Close"')
        cols.append(f'avg("1d_volume_pct") OVER f{n} / NULLIF("1d_volume_pct", 0) '
                    f'AS "ma{n}_1d_volume_pct"')
    return ",\n       ".join(cols)


FEATURES_CTE = CHOSEN_BARS_CTE + """,
stepped AS (
  SELECT *, CAST(row_number() OVER w AS BIGINT) AS position,
         lag(adj_close, 5) OVER w AS a_back, lag(volume, 1) OVER w AS v_back,
         lead(adj_close, 5) OVER w AS a_ahead, adj_close - lag(adj_close, 1) OVER w AS d,
         CAST(volume AS DOUBLE) - lag(volume, 1) OVER w AS dv
  FROM clean WINDOW w AS (PARTITION BY symbol ORDER BY bar_time)
),
changes AS (
  SELECT *, (adj_close - a_back) / NULLIF(a_back, 0) AS "5d_close_pct",
         CAST(volume - v_back AS DOUBLE) / NULLIF(v_back, 0) AS "1d_volume_pct",
         (a_ahead - adj_close) / NULLIF(adj_close, 0) AS "5d_future_pct",
         CASE WHEN d IS NULL THEN NULL WHEN d > 0 THEN d ELSE 0 END AS gain,
         CASE WHEN d IS NULL THEN NULL WHEN d < 0 THEN d ELSE 0 END AS loss,
         CASE WHEN dv IS NULL THEN NULL WHEN dv > 0 THEN dv ELSE 0 END AS gain_v,
         CASE WHEN dv IS NULL THEN NULL WHEN dv < 0 THEN dv ELSE 0 END AS loss_v
  FROM stepped
),
features AS (
  SELECT symbol, bar_time, trade_date, position, open, high, low, close, adj_close, volume,
       "5d_close_pct", "1d_volume_pct", "5d_future_pct",
       CAST(CASE WHEN "5d_future_pct" IS NULL OR isnan("5d_future_pct") THEN NULL
                 WHEN "5d_future_pct" > 0 THEN 1 ELSE 0 END AS INTEGER) AS buyorsell,
       """ + _indicator_select() + """
  FROM changes
  WINDOW """ + _frames() + """
)
"""

FEATURE_TABLE_SQL = "WITH " + FEATURES_CTE + "SELECT * FROM features"

PRICE_RETURN_SQL = "WITH " + FEATURES_CTE + 'SELECT symbol, bar_time, "5d_close_pct" FROM features'
VOLUME_CHANGE_SQL = "WITH " + FEATURES_CTE + 'SELECT symbol, bar_time, "1d_volume_pct" FROM features'
FORWARD_RETURN_SQL = "WITH " + FEATURES_CTE + 'SELECT symbol, bar_time, "5d_future_pct" FROM features'
DIRECTION_LABEL_SQL = ("WITH " + FEATURES_CTE +
                       'SELECT symbol, bar_time, "5d_future_pct", buyorsell FROM features')
MA_RATIO_PRICE_SQL = ("WITH " + FEATURES_CTE + "SELECT symbol, bar_time, " +
                      ", ".join(f'"ma{n}_Adj_Close"' for n in PERIODS) + " FROM features")
MA_RATIO_VOLUME_SQL = ("WITH " + FEATURES_CTE + "SELECT symbol, bar_time, " +
                       ", ".join(f'"ma{n}_1d_volume_pct"' for n in PERIODS) + " FROM features")
RSI_SQL = ("WITH " + FEATURES_CTE + "SELECT symbol, bar_time, " +
           ", ".join(f'"rsi{n}_Adj_Close"' for n in PERIODS) + " FROM features")
GAIN_LOSS_SQL = "WITH " + FEATURES_CTE + "SELECT symbol, bar_time, gain, loss FROM changes"
RSI_VOLUME_SQL = ("WITH " + FEATURES_CTE + "SELECT symbol, bar_time, " + ", ".join(
    f'100 - 100 / (1 + abs(avg(gain_v) OVER f{n} / NULLIF(avg(loss_v) OVER f{n}, 0))) AS "rsi{n}_Volume"'
    for n in PERIODS) + " FROM changes WINDOW " + _frames())
