WITH n AS (SELECT max(fetch_time) AS newest FROM tick_log),
p AS (
  SELECT ticker, max(fetch_time) AS last_fetch_time, max(datetime) AS last_datetime,
         max(datetime) FILTER (WHERE market_status = 1) AS last_open_datetime
  FROM tick_log GROUP BY ticker
)
SELECT p.*, CAST(floor((epoch_us(n.newest) - epoch_us(last_open_datetime)) / 60000000) AS BIGINT)
       AS minutes_since_open
FROM p, n
