"""Reference SQL (DuckDB dialect) for daily bars and dividend-adjusted closes."""

from barsignal.operators.bars_sql import CHOSEN_BARS_CTE

DAILY_BARS_SQL = "WITH " + CHOSEN_BARS_CTE + """
SELECT symbol, trade_date,
       first(open ORDER BY bar_time) FILTER (WHERE open IS NOT NULL AND NOT isnan(open)) AS open,
       max(high) FILTER (WHERE NOT isnan(high)) AS high,
       min(low) FILTER (WHERE NOT isnan(low)) AS low,
       last(close ORDER BY bar_time) FILTER (WHERE close IS NOT NULL AND NOT isnan(close)) AS close,
       last(adj_close ORDER BY bar_time) AS adj_close,
       CAST(sum(volume) AS BIGINT) AS volume, CAST(count(*) AS BIGINT) AS bars
FROM clean GROUP BY symbol, trade_date
"""

DIVIDEND_ADJUSTED_SQL = "WITH " + CHOSEN_BARS_CTE + r""",
paid AS (
  SELECT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol, ex_date, sum(amount) AS paid
  FROM dividends WHERE amount > 0 AND NOT isnan(amount) GROUP BY 1, 2
),
effects AS (
  SELECT p.symbol, p.ex_date, p.paid,
         (SELECT last(close ORDER BY bar_time) FROM clean c WHERE c.symbol = p.symbol
          AND c.trade_date < p.ex_date AND close > 0 AND NOT isnan(close)) AS before
  FROM paid p WHERE EXISTS (SELECT 1 FROM clean c WHERE c.symbol = p.symbol AND c.trade_date >= p.ex_date)
),
days AS (
  SELECT d.symbol, d.trade_date, coalesce(product(1 - e.paid / e.before), 1.0) AS factor
  FROM (SELECT DISTINCT symbol, trade_date FROM clean) d
  LEFT JOIN effects e ON e.symbol = d.symbol AND e.ex_date > d.trade_date AND e.paid < e.before
  GROUP BY 1, 2
)
SELECT symbol, bar_time, close, adj_close, factor,
       CASE WHEN isnan(close) THEN NULL ELSE close * factor END AS derived_adj_close
FROM clean JOIN days USING (symbol, trade_date)
"""
