"""Stored models in SQL: the statement that scores all rows at once, and reference SQL.

``SCORE_ROWS`` is Spark SQL over the frames ``scorable_rows`` and ``models``. The other
statements are in DuckDB's dialect, over ``bars`` and ``models``, and restate with plain
whole-series windows what the jobs on stored models return.
"""

from barsignal.operators.dataset_sql import DATASET_CTE, SCORABLE_CONDITION
from barsignal.schemas import FEATURE_COLUMNS

_NAMES = ", ".join(f"'{c}'" for c in FEATURE_COLUMNS)

#: Models are gathered by their inputs into one list, so each row is read once, joined to none
#: and scaled once for all models with the same inputs.
SCORE_ROWS = f"""
WITH inputs AS (
  SELECT transform(features, f -> CAST(array_position(array({_NAMES}), f) AS INT)) AS places, scaling,
         collect_list(struct(model_id, weights, coalesce(bias, 0D) AS bias, threshold)) AS models
  FROM {{models}}
  WHERE size(features) = size(weights) AND forall(features, f -> array_contains(array({_NAMES}), f))
  GROUP BY ALL
),
model_list AS (
  SELECT collect_list(struct(*)) AS lists FROM inputs
),
vectors AS (
  SELECT symbol, bar_time, l.scaling, l.models, transform(l.places, p -> element_at(value, p)) AS x
  FROM (SELECT symbol, bar_time, array({", ".join(f"`{c}`" for c in FEATURE_COLUMNS)}) AS value,
               (SELECT lists FROM model_list) AS lists FROM {{scorable_rows}})
  LATERAL VIEW explode(lists) AS l
),
centred AS (
  SELECT symbol, bar_time, scaling, models, CASE WHEN scaling = 'none' THEN x ELSE zip_with(
    x, array_repeat(aggregate(x, 0D, (a, v) -> a + v) / size(x), size(x)), (v, mean) -> v - mean) END AS centred_x
  FROM vectors WHERE scaling = 'none' OR array_min(x) < array_max(x)
),
scaled AS (
  SELECT symbol, bar_time, models, centred_x, CASE WHEN scaling = 'none' THEN 1D ELSE
    sqrt(aggregate(centred_x, 0D, (a, v) -> a + v * v) / size(centred_x)) END AS deviation
  FROM centred
),
scores AS (
  SELECT m.model_id, symbol, bar_time, m.threshold,
         aggregate(zip_with(centred_x, m.weights, (v, w) -> v * w), 0D, (a, v) -> a + v) / deviation + m.bias AS score
  FROM scaled LATERAL VIEW explode(models) AS m
),
chances AS (
  SELECT *, CASE WHEN score >= 0 THEN 1 / (1 + exp(-score)) ELSE exp(score) / (1 + exp(score)) END AS probability FROM scores
)
SELECT model_id, symbol, bar_time, score, probability, CAST(probability > threshold AS INT) AS prediction FROM chances
"""

SCORED_CTE = DATASET_CTE + f""",
valid_models AS (
  SELECT * FROM models WHERE len(weights) = len(features)
  AND len(list_filter(features, lambda f: NOT list_contains([{_NAMES}], f))) = 0
),
vectors AS (
  SELECT m.model_id, m.weights, coalesce(m.bias, 0) AS bias, m.threshold, m.scaling, f.symbol, f.bar_time, f.position,
         f.buyorsell AS label, f."5d_future_pct" AS forward_return,
         list_transform(m.features, lambda n: [{", ".join(f'f."{c}"' for c in FEATURE_COLUMNS)}][list_position([{_NAMES}], n)]) AS x
  FROM features f CROSS JOIN valid_models m WHERE f.position > 200 AND {SCORABLE_CONDITION}
),
centred AS (
  SELECT *, CASE WHEN scaling = 'none' THEN x ELSE list_transform(x, lambda v: v - list_avg(x)) END AS c
  FROM vectors WHERE scaling = 'none' OR list_min(x) < list_max(x)
),
model_scores AS (
  SELECT *, list_inner_product(c, weights) / CASE WHEN scaling = 'none' THEN 1 ELSE sqrt(list_inner_product(c, c) / len(c)) END + bias AS score
  FROM centred
),
predictions AS (
  SELECT *, CAST(probability > threshold AS INTEGER) AS prediction
  FROM (SELECT *, CASE WHEN score >= 0 THEN 1 / (1 + exp(-score)) ELSE exp(score) / (1 + exp(score)) END AS probability FROM model_scores)
)
"""

STORED_MODEL_SCORES_SQL = "WITH " + SCORED_CTE + "SELECT model_id, symbol, bar_time, score, probability, prediction FROM predictions"


def _ratio(num: str, den: str) -> str:
    return f"coalesce(CAST({num} AS DOUBLE) / NULLIF({den}, 0), 0.0)"


MODEL_RANKING_SQL = "WITH " + SCORED_CTE + f""",
ranked AS (
  SELECT *, rank() OVER (PARTITION BY model_id ORDER BY score)
            + (count(*) OVER (PARTITION BY model_id, score) - 1) / 2.0 AS place
  FROM predictions WHERE label IS NOT NULL
),
totals AS (
  SELECT model_id, count(*) AS n, sum(label) AS buys, sum(place) FILTER (WHERE label = 1) AS places,
         avg(greatest(score, 0) - label * score + ln(1 + exp(-abs(score)))) AS log_loss,
         count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp, sum(prediction) AS chosen
  FROM ranked GROUP BY model_id
)
SELECT model_id, CAST(n AS BIGINT) AS row_count, CAST(buys AS BIGINT) AS buys,
       (places - buys * (buys + 1) / 2.0) / NULLIF(CAST(buys AS DOUBLE) * (n - buys), 0) AS auc, log_loss,
       p AS precision, r AS recall, {_ratio('2 * p * r', 'p + r')} AS f1
FROM (SELECT *, {_ratio('tp', 'chosen')} AS p, {_ratio('tp', 'buys')} AS r FROM totals)
"""

SIGNAL_BACKTEST_SQL = "WITH " + SCORED_CTE + """,
steps AS (
  SELECT *, 1 + forward_return AS held, CASE WHEN prediction = 1 THEN 1 + forward_return ELSE 1 END AS followed
  FROM predictions WHERE position % 5 = 0 AND forward_return IS NOT NULL
),
paths AS (
  SELECT *, product(followed) OVER (PARTITION BY model_id, symbol ORDER BY bar_time) AS value FROM steps
),
falls AS (
  SELECT *, 1 - value / greatest(1, max(value) OVER (PARTITION BY model_id, symbol ORDER BY bar_time)) AS fall FROM paths
)
SELECT model_id, symbol, CAST(count(*) AS BIGINT) AS decisions, CAST(sum(prediction) AS BIGINT) AS buys,
       CAST(count(*) FILTER (WHERE prediction = 1 AND forward_return > 0) AS BIGINT) AS wins,
       product(followed) AS strategy_value, product(held) AS hold_value, max(fall) AS max_drawdown
FROM falls GROUP BY model_id, symbol
"""

THRESHOLD_SELECTION_SQL = "WITH " + SCORED_CTE + f""",
parts AS (
  SELECT p.*, s.split FROM predictions p JOIN split2 s USING (symbol, bar_time)
),
shares AS (
  SELECT model_id, score, sum(sum(label)) OVER above AS buys, sum(sum(1 - label)) OVER above AS sells,
         sum(sum(label)) OVER every AS all_buys, sum(sum(1 - label)) OVER every AS all_sells
  FROM parts WHERE split = 'train' GROUP BY model_id, score
  WINDOW above AS (PARTITION BY model_id ORDER BY score DESC), every AS (PARTITION BY model_id)
),
cuts AS (
  SELECT model_id, score AS cut, (buys * all_sells - sells * all_buys) / (CAST(all_buys AS DOUBLE) * all_sells) AS separation
  FROM shares WHERE all_buys > 0 AND all_sells > 0
  QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY buys * all_sells - sells * all_buys DESC, score DESC) = 1
),
counted AS (
  SELECT c.model_id, c.cut, c.separation, count(*) FILTER (WHERE score >= cut AND label = 1) AS tp,
         count(*) FILTER (WHERE score >= cut AND label = 0) AS fp, count(*) FILTER (WHERE score < cut AND label = 1) AS fn,
         count(*) FILTER (WHERE score < cut AND label = 0) AS tn,
         count(*) FILTER (WHERE prediction = 1 AND label = 1) AS stored_tp, count(*) FILTER (WHERE prediction = 1) AS stored_buys
  FROM cuts c LEFT JOIN (SELECT * FROM parts WHERE split = 'test') t USING (model_id) GROUP BY ALL
)
SELECT model_id, cut, separation, tp, fp, fn, tn, p AS precision, r AS recall, {_ratio('2 * p * r', 'p + r')} AS f1,
       {_ratio('stored_tp', 'stored_buys')} AS stored_precision, {_ratio('stored_tp', 'tp + fn')} AS stored_recall
FROM (SELECT *, {_ratio('tp', 'tp + fp')} AS p, {_ratio('tp', 'tp + fn')} AS r FROM counted)
"""
