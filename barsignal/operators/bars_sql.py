"""Reference SQL (DuckDB dialect) for bar ingestion, over a table named ``bars``.

These statements restate what the Spark operators in ``bars`` return, in plain
SQL, so tests can compare the two engines row for row.
"""

CHOSEN_BARS_CTE = r"""
chosen AS (
  SELECT * FROM (
    SELECT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol,
           bar_time, trade_date, bar_seconds, open, high, low, close, adj_close,
           volume, source, revision, published_at, bar_id,
           row_number() OVER (
             PARTITION BY upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')), bar_time
             ORDER BY revision DESC, published_at DESC, bar_id DESC) AS rk
    FROM bars) WHERE rk = 1
),
validated AS (
  SELECT *, CASE
      WHEN adj_close IS NULL OR isnan(adj_close) OR adj_close <= 0 THEN 'bad_adj_close'
      WHEN volume IS NULL OR volume < 0 THEN 'bad_volume' END AS reason
  FROM chosen
),
clean AS (
  SELECT symbol, bar_time, trade_date, bar_seconds, open, high, low, close, adj_close,
         volume, source, revision, published_at, bar_id
  FROM validated WHERE reason IS NULL
)
"""

CLEAN_BARS_SQL = "WITH " + CHOSEN_BARS_CTE + "SELECT * FROM clean"

BAR_QUARANTINE_SQL = ("WITH " + CHOSEN_BARS_CTE +
                      "SELECT bar_id, symbol, bar_time, reason FROM validated WHERE reason IS NOT NULL")

BAR_QUALITY_REPORT_SQL = "WITH " + CHOSEN_BARS_CTE + r""",
raw AS (
  SELECT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol,
         CAST(count(*) AS BIGINT) AS row_count,
         CAST(count(DISTINCT bar_id) AS BIGINT) AS records,
         CAST(count(DISTINCT symbol) AS BIGINT) AS spellings,
         CAST(count(DISTINCT CASE WHEN revision > 0 THEN bar_id END) AS BIGINT) AS corrections,
         CAST(count(DISTINCT CASE WHEN volume = 0 THEN bar_id END) AS BIGINT) AS zero_volume,
         CAST(count(DISTINCT CASE WHEN epoch_us(published_at) - epoch_us(bar_time) > 86400000000
                             THEN bar_id END) AS BIGINT) AS late
  FROM bars GROUP BY 1
),
fate AS (
  SELECT symbol, CAST(count(*) AS BIGINT) AS bars,
         CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS kept,
         CAST(count(*) FILTER (WHERE reason IS NOT NULL) AS BIGINT) AS quarantined
  FROM validated GROUP BY 1
)
SELECT r.symbol, row_count, records, spellings, corrections,
       coalesce(bars, 0) AS bars, coalesce(kept, 0) AS kept,
       coalesce(quarantined, 0) AS quarantined, zero_volume, late
FROM raw r LEFT JOIN fate f ON r.symbol = f.symbol
"""
