WITH final AS (
  SELECT ticker, datetime, max(CASE WHEN isnan(close) THEN NULL ELSE close END) AS final FROM minute_bars GROUP BY ticker, datetime
), fixed AS (
  SELECT l.* EXCLUDE (close), CASE WHEN isnan(close) THEN NULL ELSE close END AS old,
         CASE WHEN l.market_status = 1 THEN f.final END AS final
  FROM tick_log l LEFT JOIN final f ON l.ticker = f.ticker AND l.datetime = f.datetime
), versions AS (
  SELECT 'old' AS version, false AS corrected, ticker, datetime, old AS close, market_status FROM fixed
  UNION ALL
  SELECT 'new', final IS NOT NULL AND final IS DISTINCT FROM old, ticker, datetime, coalesce(final, old), market_status FROM fixed
), t AS (
  SELECT version, corrected, ticker, epoch_us(datetime) AS us,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close, market_status
  FROM versions WHERE datetime IS NOT NULL
), x0 AS (
  SELECT ((us // 60000000) - i) AS s, version, corrected, ticker, close, market_status,
         avg(close) OVER (PARTITION BY ((us // 60000000) - i), ticker, version) AS m
  FROM t, range(5) AS r(i)
), x AS (
  SELECT *, arg_min(close, abs(close - m)) OVER (PARTITION BY s, ticker, version) AS r FROM x0
), wm AS (
  SELECT to_timestamp(s * 60) AS window_start, ticker, version, count(*) FILTER (corrected) AS n_corrected,
         CAST(sum(CAST(round(close * 1000000) AS HUGEINT)) AS DOUBLE) / (count(close) * 1000000.0) AS avg_price,
         CASE WHEN count(close) >= 2 THEN sqrt(greatest(
           sum((close - r) * (close - r)) - sum(close - r) * sum(close - r) / count(close), 0)
           / (count(close) - 1)) END AS volatility,
         max(market_status) AS market_status,
         count(*) AS n_ticks
  FROM x
  GROUP BY s, ticker, version
), m AS (
  SELECT window_start, ticker, version, n_corrected, avg_price, volatility,
         CASE WHEN lag(avg_price) OVER w <> 0
              THEN 100 * (avg_price - lag(avg_price) OVER w) / lag(avg_price) OVER w END AS pct_change,
         market_status
  FROM wm WINDOW w AS (PARTITION BY ticker, version ORDER BY window_start)
)
SELECT n.window_start, n.ticker, n.n_corrected, o.avg_price AS old_avg_price, n.avg_price AS new_avg_price,
       o.volatility AS old_volatility, n.volatility AS new_volatility, o.pct_change AS old_pct_change, n.pct_change AS new_pct_change
FROM m n JOIN m o ON n.window_start = o.window_start AND n.ticker = o.ticker AND n.version = 'new' AND o.version = 'old'
WHERE n.n_corrected > 0
