WITH w AS (
  SELECT ticker, count(*) AS n_watch_rows FROM watchlist WHERE ticker IS NOT NULL GROUP BY ticker
), b AS (
  SELECT ticker, max(datetime) AS last_bar_time FROM minute_bars GROUP BY ticker
), bc AS (
  SELECT b.ticker, b.last_bar_time,
         bool_or(mb.close IS NOT NULL AND NOT isnan(mb.close)) AS last_bar_has_close
  FROM b JOIN minute_bars mb ON mb.ticker = b.ticker AND mb.datetime = b.last_bar_time
  GROUP BY 1, 2
), d AS (SELECT ticker, max(date) AS last_daily_date FROM daily_bars GROUP BY ticker)
SELECT w.ticker, bc.last_bar_time, bc.last_bar_has_close, d.last_daily_date, w.n_watch_rows
FROM w LEFT JOIN bc USING (ticker) LEFT JOIN d USING (ticker)
