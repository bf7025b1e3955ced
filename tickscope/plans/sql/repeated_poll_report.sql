WITH g AS (
  SELECT datetime, open, high, low, close, volume, ticker, fetch_time, market_status,
         count(*) AS copies
  FROM tick_log GROUP BY ALL
)
SELECT ticker, sum(copies) AS n_rows, count(*) AS n_distinct_rows,
       coalesce(sum(copies) FILTER (WHERE market_status = 1), 0) AS n_open_rows,
       count(DISTINCT datetime) FILTER (WHERE market_status = 1) AS n_open_bars,
       coalesce(sum(copies) FILTER (WHERE market_status = 0), 0) AS n_closed_rows
FROM g GROUP BY ticker
