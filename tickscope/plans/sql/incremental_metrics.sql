WITH t AS (
  SELECT ticker, epoch_us(datetime) AS us,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close, market_status,
         epoch_us(fetch_time) // 14400000000 AS run
  FROM tick_log WHERE datetime IS NOT NULL
), x0 AS (
  SELECT ((us // 60000000) - i) AS s, ticker, close, market_status, run,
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
         to_timestamp(min(run) * 14400) AS first_run, to_timestamp(max(run) * 14400) AS last_run
  FROM x
  GROUP BY s, ticker
), m AS (
  SELECT window_start, ticker, avg_price, volatility,
         CASE WHEN lag(avg_price) OVER w <> 0
              THEN 100 * (avg_price - lag(avg_price) OVER w) / lag(avg_price) OVER w END AS pct_change,
         market_status, first_run, last_run
  FROM wm WINDOW w AS (PARTITION BY ticker ORDER BY window_start)
)
SELECT * FROM m
