WITH f AS (
  SELECT max(datetime) + INTERVAL 30 SECOND AS poll FROM wide_quotes
), r AS (
  SELECT * FROM wide_quotes WHERE datetime = (SELECT max(datetime) FROM wide_quotes, f WHERE datetime <= f.poll)
), u AS (
  SELECT '^QXM' AS ticker, datetime, idx_qxm AS b FROM r
  UNION ALL SELECT '^VLT', datetime, idx_vlt FROM r
  UNION ALL SELECT '^NRD5', datetime, idx_nrd5 FROM r
  UNION ALL SELECT '^ZAI', datetime, idx_zai FROM r
  UNION ALL SELECT '000777.XS', datetime, idx_000777_xs FROM r
), idx AS (SELECT * FROM (VALUES ('^QXM'), ('^VLT'), ('^NRD5'), ('^ZAI'), ('000777.XS')) v(ticker)),
bar AS (
  SELECT ticker, datetime,
         CASE WHEN isnan(b.open) THEN NULL ELSE b.open END AS open,
         CASE WHEN isnan(b.high) THEN NULL ELSE b.high END AS high,
         CASE WHEN isnan(b.low) THEN NULL ELSE b.low END AS low,
         CASE WHEN isnan(b.close) THEN NULL ELSE b.close END AS close,
         CASE WHEN isnan(b.volume) THEN NULL ELSE b.volume END AS volume
  FROM u
), day AS (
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
       idx.ticker, date_trunc('second', f.poll) AS fetch_time,
       CAST(bar.close IS NOT NULL AS INTEGER) AS market_status
FROM idx CROSS JOIN f LEFT JOIN bar USING (ticker) LEFT JOIN day USING (ticker)
