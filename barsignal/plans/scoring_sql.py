"""Reference SQL (DuckDB dialect) for scoring, metrics and one gradient pass.

Uses the examples of ``dataset_sql`` and the fixed model w = [0.2, -0.1, 0.05,
0.3, -0.2], b = 0.1 that the scoring reports use.
"""

from barsignal.operators.dataset_sql import DATASET_CTE

WEIGHTS = [0.2, -0.1, 0.05, 0.3, -0.2]
BIAS = 0.1

_Z = " + ".join(f"features[{i + 1}] * {w}" for i, w in enumerate(WEIGHTS)) + f" + {BIAS}"
_SIGMOID = "CASE WHEN z >= 0 THEN 1 / (1 + exp(-z)) ELSE exp(z) / (1 + exp(z)) END"

SCORED_CTE = DATASET_CTE + f""",
scored AS (
  SELECT symbol, bar_time, split, label, features, {_SIGMOID} AS probability
  FROM (SELECT *, {_Z} AS z FROM examples WHERE sd <> 0)
),
predicted AS (
  SELECT *, CAST(CASE WHEN probability > 0.5 THEN 1 ELSE 0 END AS INTEGER) AS prediction
  FROM scored
),
counts AS (
  SELECT CAST(count(*) FILTER (WHERE label = 1 AND prediction = 1) AS BIGINT) AS tp,
         CAST(count(*) FILTER (WHERE label = 0 AND prediction = 1) AS BIGINT) AS fp,
         CAST(count(*) FILTER (WHERE label = 1 AND prediction = 0) AS BIGINT) AS fn,
         CAST(count(*) FILTER (WHERE label = 0 AND prediction = 0) AS BIGINT) AS tn
  FROM predicted WHERE split = 'test'
)
"""


def _ratio(num: str, den: str) -> str:
    return f"coalesce(CAST({num} AS DOUBLE) / NULLIF({den}, 0), 0.0)"


PREDICT_PROBABILITY_SQL = ("WITH " + SCORED_CTE +
                           "SELECT symbol, bar_time, split, label, probability FROM scored")
PREDICT_LABEL_SQL = ("WITH " + SCORED_CTE +
                     "SELECT symbol, bar_time, split, label, probability, prediction FROM predicted")
CONFUSION_COUNTS_SQL = "WITH " + SCORED_CTE + "SELECT tp, fp, fn, tn FROM counts"
PRECISION_RECALL_F1_SQL = "WITH " + SCORED_CTE + f"""
SELECT tp, fp, fn, p AS precision, r AS recall, {_ratio('2 * p * r', 'p + r')} AS f1
FROM (SELECT *, {_ratio('tp', 'tp + fp')} AS p, {_ratio('tp', 'tp + fn')} AS r FROM counts)"""
PER_LABEL_METRICS_SQL = "WITH " + SCORED_CTE + f"""
SELECT label, p AS precision, r AS recall, {_ratio('2 * p * r', 'p + r')} AS f_measure FROM (
  SELECT 0 AS label, {_ratio('tn', 'tn + fn')} AS p, {_ratio('tn', 'tn + fp')} AS r FROM counts
  UNION ALL
  SELECT 1 AS label, {_ratio('tp', 'tp + fp')} AS p, {_ratio('tp', 'tp + fn')} AS r FROM counts)"""
PER_SYMBOL_METRICS_SQL = "WITH " + SCORED_CTE + f"""
SELECT symbol, test_rows, tp, fp, fn, tn, p AS precision, r AS recall,
       {_ratio('2 * p * r', 'p + r')} AS f1
FROM (SELECT *, {_ratio('tp', 'tp + fp')} AS p, {_ratio('tp', 'tp + fn')} AS r FROM (
  SELECT symbol, CAST(count(*) AS BIGINT) AS test_rows,
         CAST(count(*) FILTER (WHERE label = 1 AND prediction = 1) AS BIGINT) AS tp,
         CAST(count(*) FILTER (WHERE label = 0 AND prediction = 1) AS BIGINT) AS fp,
         CAST(count(*) FILTER (WHERE label = 1 AND prediction = 0) AS BIGINT) AS fn,
         CAST(count(*) FILTER (WHERE label = 0 AND prediction = 0) AS BIGINT) AS tn
  FROM predicted WHERE split = 'test' GROUP BY symbol))"""


def _gradient_sql(l2: float, pos: float, neg: float) -> str:
    sq = sum(w * w for w in WEIGHTS)
    grads = ", ".join(f"sum(c * (p - y) * features[{i + 1}]) / count(*) + {l2} * {w} / count(*)"
                      for i, w in enumerate(WEIGHTS))
    return "WITH " + SCORED_CTE + f"""
SELECT CAST(count(*) AS BIGINT) AS row_count,
       sum(c * (greatest(z, 0) - y * z + ln(1 + exp(-abs(z))))) / count(*) + {l2} * {sq} / (2 * count(*)) AS cost,
       [{grads}] AS grad_w,
       sum(c * (p - y)) / count(*) AS grad_b
FROM (SELECT *, {_SIGMOID} AS p FROM (
  SELECT features, CAST(label AS DOUBLE) AS y, {_Z} AS z,
         CASE WHEN label = 1 THEN {pos} ELSE {neg} END AS c
  FROM examples WHERE sd <> 0 AND split = 'train'))"""


LOGLOSS_GRADIENT_SQL = _gradient_sql(0.1, 1.0, 1.0)
WEIGHTED_LOGLOSS_GRADIENT_SQL = _gradient_sql(0.0, 2.0, 1.0)
