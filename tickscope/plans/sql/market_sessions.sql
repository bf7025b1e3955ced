WITH polls AS (
  SELECT ticker, fetch_time, max(market_status) AS market_status FROM tick_log GROUP BY ALL
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY fetch_time)
            - row_number() OVER (PARTITION BY ticker, market_status ORDER BY fetch_time) AS stretch
  FROM polls
)
SELECT ticker, market_status, min(fetch_time) AS first_poll, max(fetch_time) AS last_poll, count(*) AS n_polls
FROM placed GROUP BY ticker, market_status, stretch
