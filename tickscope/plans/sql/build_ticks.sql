WITH f AS (SELECT TIMESTAMPTZ '2026-03-02 16:00:00+00' AS poll),
w AS (SELECT DISTINCT ticker FROM watchlist WHERE ticker IS NOT NULL),
bar AS (
  SELECT ticker, datetime,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
  FROM minute_bars, f WHERE datetime <= f.poll
  QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY datetime DESC,
      CASE WHEN isnan(close) THEN NULL ELSE close END DESC NULLS LAST,
      CASE WHEN isnan(volume) THEN NULL ELSE volume END DESC NULLS LAST,
      CASE WHEN isnan(open) THEN NULL ELSE open END DESC NULLS LAST,
      CASE WHEN isnan(high) THEN NULL ELSE high END DESC NULLS LAST,
      CASE WHEN isnan(low) THEN NULL ELSE low END DESC NULLS LAST) = 1
),
day AS (
  SELECT ticker, CASE WHEN isnan(close) THEN NULL ELSE close END AS close
  FROM daily_bars, f WHERE date <= CAST(f.poll AT TIME ZONE 'UTC' AS DATE)
  QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC,
      CASE WHEN isnan(close) THEN NULL ELSE close END DESC NULLS LAST) = 1
)
SELECT coalesce(bar.datetime, f.poll) AS datetime,
       CASE WHEN bar.close IS NOT NULL THEN bar.open ELSE day.close END AS open,
       CASE WHEN bar.close IS NOT NULL THEN bar.high ELSE day.close END AS high,
       CASE WHEN bar.close IS NOT NULL THEN bar.low ELSE day.close END AS low,
       CASE WHEN bar.close IS NOT NULL THEN bar.close ELSE day.close END AS close,
       CASE WHEN bar.close IS NOT NULL THEN bar.volume END AS volume,
       w.ticker, date_trunc('second', f.poll) AS fetch_time,
       CAST(bar.close IS NOT NULL AS INTEGER) AS market_status
FROM w CROSS JOIN f LEFT JOIN bar USING (ticker) LEFT JOIN day USING (ticker)
