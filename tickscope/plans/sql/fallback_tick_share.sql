SELECT ticker, CAST(fetch_time AT TIME ZONE 'UTC' AS DATE) AS fetch_date,
       count(*) AS n_ticks,
       count(*) FILTER (WHERE market_status = 0) AS n_closed,
       count(*) FILTER (WHERE close IS NULL OR isnan(close)) AS n_no_price,
       count(*) FILTER (WHERE market_status = 0) / count(*) AS closed_share
FROM tick_log GROUP BY 1, 2
