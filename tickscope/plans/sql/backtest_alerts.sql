WITH w AS (
  SELECT DISTINCT ticker FROM watchlist WHERE ticker IS NOT NULL
), bounds AS (
  SELECT epoch_us(min(datetime)) // 60000000 AS a, epoch_us(max(datetime)) // 60000000 AS b
  FROM minute_bars
), polls AS (
  SELECT to_timestamp(m * 60) AS f FROM bounds, range(a, b + 1) AS r(m)
), grid AS (
  SELECT w.ticker, polls.f FROM w CROSS JOIN polls
), bar AS (
  SELECT ticker, datetime,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
  FROM minute_bars WHERE datetime IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker, datetime ORDER BY
      CASE WHEN isnan(close) THEN NULL ELSE close END DESC NULLS LAST,
      CASE WHEN isnan(volume) THEN NULL ELSE volume END DESC NULLS LAST,
      CASE WHEN isnan(open) THEN NULL ELSE open END DESC NULLS LAST,
      CASE WHEN isnan(high) THEN NULL ELSE high END DESC NULLS LAST,
      CASE WHEN isnan(low) THEN NULL ELSE low END DESC NULLS LAST) = 1
), day AS (
  SELECT ticker, date, max(CASE WHEN isnan(close) THEN NULL ELSE close END) AS close
  FROM daily_bars WHERE date IS NOT NULL GROUP BY ticker, date
), g2 AS (
  SELECT grid.ticker, grid.f, CAST(grid.f AT TIME ZONE 'UTC' AS DATE) AS fd,
         bar.datetime AS bdt, bar.open AS bo, bar.high AS bh, bar.low AS bl, bar.close AS bc,
         bar.volume AS bv
  FROM grid ASOF LEFT JOIN bar ON grid.ticker = bar.ticker AND grid.f >= bar.datetime
), g3 AS (
  SELECT g2.*, day.close AS dc
  FROM g2 ASOF LEFT JOIN day ON g2.ticker = day.ticker AND g2.fd >= day.date
), polled AS (
SELECT coalesce(bdt, f) AS datetime,
       CASE WHEN bc IS NOT NULL THEN bo ELSE dc END AS open,
       CASE WHEN bc IS NOT NULL THEN bh ELSE dc END AS high,
       CASE WHEN bc IS NOT NULL THEN bl ELSE dc END AS low,
       CASE WHEN bc IS NOT NULL THEN bc ELSE dc END AS close,
       CASE WHEN bc IS NOT NULL THEN bv END AS volume,
       ticker, f AS fetch_time,
       CAST(bc IS NOT NULL AS INTEGER) AS market_status
FROM g3
), t AS (
  SELECT ticker, epoch_us(datetime) AS us,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close, market_status
  FROM polled WHERE datetime IS NOT NULL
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
)
SELECT window_start, ticker, pct_change, volatility,
       CASE WHEN pct_change < -2 THEN 'drop' WHEN pct_change > 2 THEN 'surge' END AS price_alert,
       coalesce(volatility > 5, false) AS volatility_alert
FROM m
WHERE pct_change < -2 OR pct_change > 2 OR volatility > 5
