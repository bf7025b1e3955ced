SELECT ticker, date, CASE WHEN isnan(close) THEN NULL ELSE close END AS close
FROM daily_bars WHERE date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC,
    CASE WHEN isnan(close) THEN NULL ELSE close END DESC NULLS LAST) = 1
