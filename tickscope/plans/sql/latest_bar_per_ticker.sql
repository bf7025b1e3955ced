SELECT ticker, datetime,
       CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
       CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
       CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
       CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
       CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
FROM minute_bars WHERE datetime IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY datetime DESC,
    CASE WHEN isnan(close) THEN NULL ELSE close END DESC NULLS LAST,
    CASE WHEN isnan(volume) THEN NULL ELSE volume END DESC NULLS LAST,
    CASE WHEN isnan(open) THEN NULL ELSE open END DESC NULLS LAST,
    CASE WHEN isnan(high) THEN NULL ELSE high END DESC NULLS LAST,
    CASE WHEN isnan(low) THEN NULL ELSE low END DESC NULLS LAST) = 1
