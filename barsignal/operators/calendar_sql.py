"""Reference SQL (DuckDB dialect) for missing trading days."""

from barsignal.operators.bars_sql import CHOSEN_BARS_CTE

SERIES_GAPS_SQL = "WITH " + CHOSEN_BARS_CTE + r""",
delivered AS (
  SELECT DISTINCT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol, trade_date FROM bars
),
spans AS (
  SELECT symbol, exchange, min(trade_date) AS first_day, max(trade_date) AS last_day
  FROM clean JOIN instruments USING (symbol) GROUP BY ALL
),
trading AS (
  SELECT s.exchange, d.trade_date
  FROM (SELECT DISTINCT trade_date FROM delivered) d JOIN spans s ON d.trade_date BETWEEN s.first_day AND s.last_day
  LEFT JOIN delivered b ON b.symbol = s.symbol AND b.trade_date = d.trade_date
  GROUP BY ALL HAVING 2 * count(b.symbol) >= count(*)
),
pairs AS (
  SELECT symbol, exchange, trade_date AS last_before,
         lead(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date) AS first_after
  FROM (SELECT DISTINCT symbol, trade_date FROM clean) JOIN spans USING (symbol)
)
SELECT p.symbol, last_before, first_after, CAST(count(*) AS BIGINT) AS missing_days, CAST(count(b.symbol) AS BIGINT) AS rejected_days
FROM pairs p JOIN trading t ON t.exchange = p.exchange AND t.trade_date > last_before AND t.trade_date < first_after
LEFT JOIN delivered b ON b.symbol = p.symbol AND b.trade_date = t.trade_date
GROUP BY ALL
"""
