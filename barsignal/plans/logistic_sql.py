"""Reference SQL (DuckDB dialect) for fixed-rate gradient descent.

A recursive CTE carries (epoch, weights, bias); each step aggregates the
gradient over all train examples of ``dataset_sql`` and steps once, exactly
like the Spark trainer's epochs.
"""

from barsignal.operators.dataset_sql import DATASET_CTE

FEATURES = ["5d_close_pct", "1d_volume_pct", "ma200_Adj_Close", "rsi200_Adj_Close",
            "ma200_1d_volume_pct"]


def gradient_descent_sql(rate: float = 0.1, epochs: int = 20, l2: float = 0.0,
                         pos: float = 1.0, neg: float = 1.0) -> str:
    dim = len(FEATURES)
    ws = [f"w{i}" for i in range(dim)]
    z = " + ".join(f"t.x[{i + 1}] * f.w{i}" for i in range(dim)) + " + f.b"
    sig = f"(CASE WHEN ({z}) >= 0 THEN 1 / (1 + exp(-({z}))) ELSE exp({z}) / (1 + exp({z})) END)"
    c = f"(CASE WHEN t.y = 1 THEN {pos} ELSE {neg} END)"
    steps = ", ".join(
        f"f.w{i} - {rate} * (sum({c} * ({sig} - t.y) * t.x[{i + 1}]) / any_value(t.m) "
        f"+ {l2} * f.w{i} / any_value(t.m))" for i in range(dim))
    step_b = f"f.b - {rate} * (sum({c} * ({sig} - t.y)) / any_value(t.m))"
    zeros = ", ".join("0.0::DOUBLE" for _ in range(dim + 1))
    terms = " UNION ALL ".join(
        f"SELECT '{name}' AS term, w{i} AS weight FROM final" for i, name in enumerate(FEATURES))
    return ("WITH RECURSIVE " + DATASET_CTE + f""",
train AS (
  SELECT CAST(label AS DOUBLE) AS y, features AS x, count(*) OVER () AS m
  FROM examples WHERE sd <> 0 AND split = 'train'
),
fit(epoch, {', '.join(ws)}, b) AS (
  SELECT 0, {zeros}
  UNION ALL
  SELECT f.epoch + 1, {steps}, {step_b}
  FROM fit f, train t
  WHERE f.epoch < {epochs}
  GROUP BY f.epoch, {', '.join('f.' + w for w in ws)}, f.b
),
final AS (SELECT * FROM fit WHERE epoch = {epochs})
{terms} UNION ALL SELECT 'bias' AS term, b AS weight FROM final""")


LOGREG_GD_SQL = gradient_descent_sql()
LOGREG_L2_SQL = gradient_descent_sql(l2=0.1)
LOGREG_WEIGHTED_SQL = gradient_descent_sql(pos=2.0, neg=1.0)


def bold_driver_sql(rate: float = 1e-4, epochs: int = 200, l2: float = 0.1) -> str:
    """The bold-driver run as a recursive CTE: one row of state per epoch.

    State after epoch k: weights and bias to evaluate next, rate, saved weights,
    saved cost, tie count, done; plus what epoch k-1 recorded (cost, stepped
    weights, rate used). Costs within relative 1e-12 count as equal.
    """
    dim = len(FEATURES)
    w = [f"w{i}" for i in range(dim)]
    sw = [f"sw{i}" for i in range(dim)]
    hw = [f"hw{i}" for i in range(dim)]
    z = " + ".join(f"t.x[{i + 1}] * f.w{i}" for i in range(dim)) + " + f.b"
    sig = f"(CASE WHEN ({z}) >= 0 THEN 1 / (1 + exp(-({z}))) ELSE exp({z}) / (1 + exp({z})) END)"
    loss = f"(greatest({z}, 0) - t.y * ({z}) + ln(1 + exp(-abs({z}))))"
    sq = " + ".join(f"f.w{i} * f.w{i}" for i in range(dim))
    grads = ", ".join(f"sum(({sig} - t.y) * t.x[{i + 1}]) AS g{i}" for i in range(dim))
    state = ", ".join(["f.k", *[f"f.{c}" for c in w], "f.b", "f.rate", *[f"f.{c}" for c in sw],
                       "f.sb", "f.scost", "f.ties"])
    agg = (f"SELECT {state}, any_value(t.m) AS m, sum({loss}) AS ls, {grads}, "
           f"sum({sig} - t.y) AS gb FROM fit f, train t WHERE NOT f.done "
           f"GROUP BY {state}")
    cost = f"(a.ls / a.m + {l2} * ({sq.replace('f.', 'a.')}) / (2 * a.m))"
    nw = [f"(a.w{i} - a.rate * (a.g{i} / a.m + {l2} * a.w{i} / a.m))" for i in range(dim)]
    nb = "(a.b - a.rate * (a.gb / a.m))"
    rise = "(NOT o.eq AND o.j > o.scost)"
    fall = "(NOT o.eq AND o.j < o.scost)"
    zeros = ", ".join("0.0::DOUBLE" for _ in range(dim))
    return ("WITH RECURSIVE " + DATASET_CTE + f""",
train AS (
  SELECT CAST(label AS DOUBLE) AS y, features AS x, count(*) OVER () AS m
  FROM examples WHERE sd <> 0 AND split = 'train'
),
fit(k, {', '.join(w)}, b, rate, {', '.join(sw)}, sb, scost, ties, done,
    hcost, {', '.join(hw)}, hb, hrate, stopped) AS (
  SELECT 0, {zeros}, 0.0::DOUBLE, {rate}::DOUBLE, {zeros}, 0.0::DOUBLE, 0.0::DOUBLE, 0, false,
         NULL::DOUBLE, {', '.join('NULL::DOUBLE' for _ in range(dim))}, NULL::DOUBLE, NULL::DOUBLE,
         false
  UNION ALL
  SELECT o.k + 1,
         {', '.join(f"CASE WHEN {rise} THEN o.sw{i} ELSE o.n{i} END" for i in range(dim))},
         CASE WHEN {rise} THEN o.sb ELSE o.nb END,
         CASE WHEN {rise} THEN o.rate * 0.5 WHEN {fall} THEN o.rate * 1.05 ELSE o.rate END,
         {', '.join(f"CASE WHEN o.stop THEN o.sw{i} WHEN {rise} THEN o.sw{i} ELSE o.n{i} END" for i in range(dim))},
         CASE WHEN o.stop THEN o.sb WHEN {rise} THEN o.sb ELSE o.nb END,
         CASE WHEN o.stop THEN o.scost ELSE o.j END,
         o.nties, o.stop OR o.k + 1 >= {epochs},
         o.j, {', '.join(f"o.n{i}" for i in range(dim))}, o.nb, o.rate, o.stop
  FROM (
    SELECT q.*, q.eq AND q.ties + 1 >= 4 AS stop,
           CASE WHEN q.eq THEN q.ties + 1 ELSE 0 END AS nties
    FROM (
      SELECT a.*, {cost} AS j,
             abs({cost} - a.scost) <= 1e-12 * greatest(abs({cost}), abs(a.scost)) AS eq,
             {', '.join(f"{nw[i]} AS n{i}" for i in range(dim))}, {nb} AS nb
      FROM ({agg}) a
    ) q
  ) o
)
""")


_BOLD = bold_driver_sql()
TRAINING_HISTORY_SQL = (_BOLD + "SELECT CAST(k - 1 AS INTEGER) AS epoch, hcost AS cost, [" +
                        ", ".join(f"hw{i}" for i in range(len(FEATURES))) +
                        "] AS weights, hb AS bias, hrate AS learning_rate FROM fit WHERE k > 0")
LOGREG_BOLD_DRIVER_SQL = (_BOLD + ", final AS (SELECT * FROM fit WHERE k = (SELECT max(k) FROM fit)) " +
                          " UNION ALL ".join(f"SELECT '{n}' AS term, w{i} AS weight FROM final"
                                             for i, n in enumerate(FEATURES)) +
                          " UNION ALL SELECT 'bias' AS term, b AS weight FROM final")
LOGREG_EARLY_STOP_SQL = (_BOLD + "SELECT CAST(k AS INTEGER) AS epochs_run, stopped AS stopped_early, "
                         "hcost AS last_cost, rate AS final_rate FROM fit "
                         "WHERE k = (SELECT max(k) FROM fit)")

_Z_TEST = " + ".join(f"e.features[{i + 1}] * f.w{i}" for i in range(len(FEATURES))) + " + f.b"
_SIGMOID = "CASE WHEN z >= 0 THEN 1 / (1 + exp(-z)) ELSE exp(z) / (1 + exp(z)) END"
_PREDICTIONS = (", final AS (SELECT * FROM fit WHERE k = (SELECT max(k) FROM fit)), "
                f"scored AS (SELECT e.symbol, e.bar_time, e.label, {_Z_TEST} AS z "
                "FROM examples e, final f WHERE e.sd <> 0 AND e.split = 'test'), "
                f"predictions AS (SELECT symbol, bar_time, label, {_SIGMOID} AS probability "
                "FROM scored), "
                "predicted AS (SELECT *, CAST(CASE WHEN probability > 0.5 THEN 1 ELSE 0 END AS "
                "INTEGER) AS prediction FROM predictions) ")
BUY_SELL_SIGNALS_SQL = (_BOLD + _PREDICTIONS +
                        "SELECT symbol, bar_time, label, probability, prediction FROM predicted")


def _ratio(num: str, den: str) -> str:
    return f"coalesce(CAST({num} AS DOUBLE) / NULLIF({den}, 0), 0.0)"


BUY_SELL_METRICS_SQL = (_BOLD + _PREDICTIONS + f""",
counts AS (
  SELECT CAST(count(*) FILTER (WHERE label = 1 AND prediction = 1) AS BIGINT) AS tp,
         CAST(count(*) FILTER (WHERE label = 0 AND prediction = 1) AS BIGINT) AS fp,
         CAST(count(*) FILTER (WHERE label = 1 AND prediction = 0) AS BIGINT) AS fn,
         CAST(count(*) FILTER (WHERE label = 0 AND prediction = 0) AS BIGINT) AS tn
  FROM predicted)
SELECT tp, fp, fn, tn, p AS precision, r AS recall, {_ratio('2 * p * r', 'p + r')} AS f1
FROM (SELECT *, {_ratio('tp', 'tp + fp')} AS p, {_ratio('tp', 'tp + fn')} AS r FROM counts)""")
