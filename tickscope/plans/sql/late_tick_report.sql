SELECT ticker, CAST(fetch_time AT TIME ZONE 'UTC' AS DATE) AS fetch_date,
       count(*) AS n_ticks,
       count(*) FILTER (WHERE datetime IS NULL) AS n_null_time,
       count(*) FILTER (WHERE epoch_us(fetch_time) - epoch_us(datetime) > 600000000) AS n_late,
       count(*) FILTER (WHERE epoch_us(fetch_time) - epoch_us(datetime) > 600000000
                        AND market_status = 1) AS n_late_open,
       CAST(floor(max(epoch_us(fetch_time) - epoch_us(datetime)) / 1000000) AS BIGINT) AS max_lag_seconds
FROM tick_log GROUP BY 1, 2
