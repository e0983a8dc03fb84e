"""Reference SQL (DuckDB dialect) for feature relevance and model drift."""

from barsignal.operators.dataset_sql import DATASET_CTE
from barsignal.plans.stored_models_sql import SCORED_CTE
from barsignal.schemas import FEATURE_COLUMNS, LABEL

_COLUMNS = sorted([*FEATURE_COLUMNS, LABEL])

FEATURE_RELEVANCE_SQL = "WITH " + DATASET_CTE + f""",
train AS (
  SELECT symbol, bar_time, {", ".join(f'CAST("{c}" AS DOUBLE) AS "{c}"' for c in _COLUMNS)} FROM split2 WHERE split = 'train'
),
long AS (UNPIVOT train ON {", ".join(f'"{c}"' for c in _COLUMNS)} INTO NAME input VALUE value),
ranked AS (
  SELECT symbol, bar_time, input, rank() OVER (PARTITION BY input ORDER BY value)
         + (count(*) OVER (PARTITION BY input, value) - 1) / 2.0 AS place
  FROM long
)
SELECT a.input AS first_column, b.input AS second_column, CAST(count(*) AS BIGINT) AS row_count,
       CASE WHEN min(a.place) < max(a.place) AND min(b.place) < max(b.place) THEN corr(a.place, b.place) END AS rank_correlation
FROM ranked a JOIN ranked b ON a.symbol = b.symbol AND a.bar_time = b.bar_time AND a.input < b.input
GROUP BY ALL
"""

MODEL_DRIFT_SQL = "WITH " + SCORED_CTE + """,
inputs AS (
  SELECT DISTINCT model_id, symbol, bar_time, unnest(features) AS input, unnest(x) AS value
  FROM (SELECT p.model_id, p.symbol, p.bar_time, m.features, v.x
        FROM predictions p JOIN valid_models m USING (model_id) JOIN vectors v USING (model_id, symbol, bar_time))
  UNION ALL SELECT model_id, symbol, bar_time, 'score', score FROM predictions
),
aged AS (
  SELECT model_id, input, value, CAST(bar_time < trained_at AS INTEGER) AS old FROM inputs JOIN models USING (model_id)
),
shares AS (
  SELECT model_id, input, sum(old) OVER every AS old_rows, sum(1 - old) OVER every AS new_rows,
         sum(old) OVER through AS old_through, sum(1 - old) OVER through AS new_through
  FROM aged WINDOW every AS (PARTITION BY model_id, input), through AS (PARTITION BY model_id, input ORDER BY value)
)
SELECT model_id, input, CAST(any_value(old_rows) AS BIGINT) AS old_rows, CAST(any_value(new_rows) AS BIGINT) AS new_rows,
       max(abs(old_through / NULLIF(CAST(old_rows AS DOUBLE), 0) - new_through / NULLIF(CAST(new_rows AS DOUBLE), 0))) AS drift
FROM shares GROUP BY model_id, input
"""
