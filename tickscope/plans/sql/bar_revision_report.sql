WITH v AS (
  SELECT ticker, datetime, open, high, low, close, volume, count(*) AS copies
  FROM minute_bars GROUP BY ALL
)
SELECT ticker, datetime, sum(copies) AS n_copies, count(*) AS n_versions,
       min(CASE WHEN isnan(close) THEN NULL ELSE close END) AS min_close,
       max(CASE WHEN isnan(close) THEN NULL ELSE close END) AS max_close
FROM v GROUP BY ticker, datetime HAVING sum(copies) > 1
