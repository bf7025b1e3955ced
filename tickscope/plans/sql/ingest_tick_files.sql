WITH raw AS (
  SELECT file_path, line_no, line,
         regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1) AS f0
  FROM tick_csv_lines
  WHERE line <> '' AND line <> 'datetime,open,high,low,close,volume,ticker,fetch_time,market_status'
), p AS (
  SELECT file_path, line_no, line,
         list_transform(f0, lambda x: CASE WHEN length(x) >= 2 AND x LIKE '"%"'
                                      THEN replace(x[2:-2], '""', '"') ELSE x END) AS f
  FROM raw
), t AS (
  SELECT *,
    CASE WHEN regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})?')
         THEN try_strptime(replace(replace(substr(f[1], 1, 10) || ' ' || substr(f[1], 12), 'Z', '+00:00') ||
              CASE WHEN length(f[1]) = 19 THEN '+00:00' ELSE '' END, '+00:00+00:00', '+00:00'),
              '%Y-%m-%d %H:%M:%S%z') END AS dt,
    CASE WHEN regexp_full_match(f[8], '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})?')
         THEN try_strptime(replace(replace(substr(f[8], 1, 10) || ' ' || substr(f[8], 12), 'Z', '+00:00') ||
              CASE WHEN length(f[8]) = 19 THEN '+00:00' ELSE '' END, '+00:00+00:00', '+00:00'),
              '%Y-%m-%d %H:%M:%S%z') END AS ft
  FROM p
), r AS (
  SELECT *,
    CASE WHEN len(f) <> 9 THEN 'field_count'
         WHEN f[1] = '' OR dt IS NULL OR ft IS NULL THEN 'bad_timestamp'
         WHEN list_bool_or(list_transform(f[2:6], lambda x: x <> '' AND NOT regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))) THEN 'bad_number'
         WHEN f[9] NOT IN ('0', '1') THEN 'bad_status' END AS reason
  FROM t
)
SELECT dt AS datetime,
       CASE WHEN f[2] = '' THEN NULL ELSE CAST(f[2] AS DOUBLE) END AS open,
       CASE WHEN f[3] = '' THEN NULL ELSE CAST(f[3] AS DOUBLE) END AS high,
       CASE WHEN f[4] = '' THEN NULL ELSE CAST(f[4] AS DOUBLE) END AS low,
       CASE WHEN f[5] = '' THEN NULL ELSE CAST(f[5] AS DOUBLE) END AS close,
       CASE WHEN f[6] = '' THEN NULL ELSE CAST(f[6] AS DOUBLE) END AS volume,
       f[7] AS ticker, ft AS fetch_time, CAST(f[9] AS INTEGER) AS market_status,
       file_path, line_no
FROM r WHERE reason IS NULL
