WITH u AS (
  SELECT '^QXM' AS ticker, datetime, idx_qxm AS b FROM wide_quotes
  UNION ALL SELECT '^VLT', datetime, idx_vlt FROM wide_quotes
  UNION ALL SELECT '^NRD5', datetime, idx_nrd5 FROM wide_quotes
  UNION ALL SELECT '^ZAI', datetime, idx_zai FROM wide_quotes
  UNION ALL SELECT '000777.XS', datetime, idx_000777_xs FROM wide_quotes
)
SELECT ticker, datetime,
       CASE WHEN isnan(b.open) THEN NULL ELSE b.open END AS open,
       CASE WHEN isnan(b.high) THEN NULL ELSE b.high END AS high,
       CASE WHEN isnan(b.low) THEN NULL ELSE b.low END AS low,
       CASE WHEN isnan(b.close) THEN NULL ELSE b.close END AS close,
       CASE WHEN isnan(b.volume) THEN NULL ELSE b.volume END AS volume
FROM u
