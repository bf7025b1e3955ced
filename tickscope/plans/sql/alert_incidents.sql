WITH t AS (
  SELECT ticker, epoch_us(datetime) AS us,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close, market_status
  FROM tick_log WHERE datetime IS NOT NULL
), x0 AS (
  SELECT ((us // 60000000) - i) AS s, ticker, close, market_status,
         avg(close) OVER (PARTITION BY ((us // 60000000) - i), ticker) AS m
  FROM t, range(5) AS r(i)
), x AS (
  SELECT *, arg_min(close, abs(close - m)) OVER (PARTITION BY s, ticker) AS r FROM x0
), wm AS (
  SELECT to_timestamp(s * 60) AS window_start, ticker,
         CAST(sum(CAST(round(close * 1000000) AS HUGEINT)) AS DOUBLE) / (count(close) * 1000000.0) AS avg_price,
         CASE WHEN count(close) >= 2 THEN sqrt(greatest(
           sum((close - r) * (close - r)) - sum(close - r) * sum(close - r) / count(close), 0)
           / (count(close) - 1)) END AS volatility,
         max(market_status) AS market_status,
         count(*) AS n_ticks
  FROM x
  GROUP BY s, ticker
), m AS (
  SELECT window_start, ticker, avg_price, volatility,
         CASE WHEN lag(avg_price) OVER w <> 0
              THEN 100 * (avg_price - lag(avg_price) OVER w) / lag(avg_price) OVER w END AS pct_change,
         market_status
  FROM wm WINDOW w AS (PARTITION BY ticker ORDER BY window_start)
), alerts AS (
  SELECT ticker, 'drop' AS kind, window_start, pct_change AS value FROM m WHERE pct_change < -2
  UNION ALL SELECT ticker, 'surge', window_start, pct_change FROM m WHERE pct_change > 2
  UNION ALL SELECT ticker, 'volatility', window_start, volatility FROM m WHERE volatility > 5
), marked AS (
  SELECT *, coalesce(window_start - lag(window_start) OVER (PARTITION BY ticker, kind ORDER BY window_start) >= INTERVAL 5 MINUTE, true) AS fresh
  FROM alerts
), numbered AS (
  SELECT *, count(*) FILTER (fresh) OVER (PARTITION BY ticker, kind ORDER BY window_start) AS incident FROM marked
)
SELECT ticker, kind, min(window_start) AS first_window, max(window_start) AS last_window, count(*) AS n_alerts,
       CASE WHEN kind = 'drop' THEN min(value) ELSE max(value) END AS peak
FROM numbered GROUP BY ticker, kind, incident
