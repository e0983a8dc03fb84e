"""Reference SQL (DuckDB dialect) for the dataset steps, over ``bars`` and ``instruments``.

Whole-series windows in plain SQL: what the distributed numbering and split
must reproduce exactly.
"""

from barsignal.operators.indicators_sql import FEATURES_CTE, PERIODS

_PRESENT = ["open", "high", "low", "close", "adj_close"]
_FEATURES = (['"5d_close_pct"', '"1d_volume_pct"'] +
             [f'"{p}{n}_{s}"' for n in PERIODS
              for p, s in (("ma", "Adj_Close"), ("rsi", "Adj_Close"), ("ma", "1d_volume_pct"))])
DEFAULT_FEATURES = ['"5d_close_pct"', '"1d_volume_pct"', '"ma200_Adj_Close"',
                    '"rsi200_Adj_Close"', '"ma200_1d_volume_pct"']


def _present(cols: list[str]) -> str:
    return " AND ".join(f"({c} IS NOT NULL AND NOT isnan({c}))" for c in cols)


SCORABLE_CONDITION = (_present(_PRESENT + _FEATURES) + " AND volume IS NOT NULL")
_COMPLETE_COND = SCORABLE_CONDITION + ' AND ' + _present(['"5d_future_pct"']) + " AND buyorsell IS NOT NULL"

_MU = "(" + " + ".join(DEFAULT_FEATURES) + ") / 5.0"

DATASET_CTE = FEATURES_CTE + f""",
usable AS (
  SELECT * FROM features WHERE position > 200 AND {_COMPLETE_COND}
),
split AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY symbol ORDER BY bar_time) AS BIGINT) AS split_position,
         count(*) OVER (PARTITION BY symbol) AS n_usable
  FROM usable
),
split2 AS (
  SELECT *, CASE WHEN 5 * split_position < 4 * n_usable THEN 'train' ELSE 'test' END AS split
  FROM split
),
moments AS (
  SELECT *, {_MU} AS mu FROM split2
),
moments2 AS (
  SELECT *, sqrt((""" + " + ".join(f"({c} - mu) * ({c} - mu)" for c in DEFAULT_FEATURES) + """) / 5.0) AS sd
  FROM moments
),
examples AS (
  SELECT symbol, bar_time, split, CAST(buyorsell AS INTEGER) AS label,
         [""" + ", ".join(f"({c} - mu) / sd" for c in DEFAULT_FEATURES) + """] AS features,
         sd
  FROM moments2
)
"""

WARMUP_TRIM_SQL = "WITH " + FEATURES_CTE + "SELECT symbol, bar_time, position FROM features WHERE position > 200"
COMPLETE_ROWS_SQL = "WITH " + DATASET_CTE + "SELECT symbol, bar_time, position FROM usable"
SCORABLE_ROWS_SQL = ("WITH " + FEATURES_CTE + "SELECT symbol, bar_time, buyorsell, " +
                     ", ".join(_FEATURES) + f" FROM features WHERE position > 200 AND {SCORABLE_CONDITION}")
FEATURE_MATRIX_SQL = ("WITH " + DATASET_CTE + "SELECT symbol, bar_time, " + ", ".join(DEFAULT_FEATURES) +
                      ", buyorsell AS label FROM usable")
CHRONOLOGICAL_SPLIT_SQL = ("WITH " + DATASET_CTE +
                           "SELECT symbol, bar_time, split_position, split FROM split2")
ROW_ZSCORE_SQL = ("WITH " + DATASET_CTE +
                  "SELECT symbol, bar_time, CASE WHEN sd = 0 THEN NULL ELSE features END AS features "
                  "FROM examples")
TRAINING_SET_SQL = ("WITH " + DATASET_CTE +
                    "SELECT symbol, bar_time, split, label, features FROM examples WHERE sd <> 0")
LABEL_BALANCE_SQL = ("WITH " + DATASET_CTE + """
SELECT symbol, split, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS buys,
       count(*) FILTER (WHERE label = 1) / count(*) AS buy_share
FROM examples WHERE sd <> 0 GROUP BY symbol, split""")
SERIES_CATALOG_SQL = ("WITH " + DATASET_CTE + """
, spans AS (
  SELECT symbol, min(bar_time) AS first_bar, max(bar_time) AS last_bar,
         CAST(count(*) AS BIGINT) AS bars, min(bar_seconds) AS bar_seconds
  FROM clean GROUP BY symbol
), sizes AS (
  SELECT symbol, CAST(count(*) AS BIGINT) AS usable,
         CAST(count(*) FILTER (WHERE split = 'train') AS BIGINT) AS train_rows,
         CAST(count(*) FILTER (WHERE split = 'test') AS BIGINT) AS test_rows
  FROM split2 GROUP BY symbol
)
SELECT s.symbol, first_bar, last_bar, bars, coalesce(usable, 0) AS usable,
       coalesce(train_rows, 0) AS train_rows, coalesce(test_rows, 0) AS test_rows,
       CAST(bar_seconds AS INTEGER) AS bar_seconds, i.exchange
FROM spans s LEFT JOIN sizes z ON s.symbol = z.symbol
LEFT JOIN instruments i ON s.symbol = i.symbol""")
