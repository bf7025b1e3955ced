WITH c AS (
  SELECT to_timestamp(((epoch_us(min(fetch_time)) + epoch_us(max(fetch_time))) // 2) / 1e6) AS cut
  FROM tick_log
), all_t AS (
  SELECT ticker, epoch_us(datetime) AS us, fetch_time >= (SELECT cut FROM c) AS arriving,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close, market_status
  FROM tick_log WHERE datetime IS NOT NULL
), wm AS (
  SELECT to_timestamp(((us // 60000000) - i) * 60) AS window_start, ticker,
         CAST(sum(CAST(round(close * 1000000) AS HUGEINT)) AS DOUBLE) / (count(close) * 1000000.0) AS avg_price,
         stddev_samp(close) AS volatility,
         max(market_status) AS market_status,
         bool_or(arriving) AS touched,
         bool_or(NOT arriving) AS existed
  FROM all_t, range(5) AS r(i)
  GROUP BY 1, 2
)
SELECT window_start, ticker, avg_price, volatility, market_status,
       CASE WHEN existed THEN 'update' ELSE 'insert' END AS action
FROM wm WHERE touched
