WITH r AS (
  SELECT 'init' AS log, StructField.CurrentDateTime AS c, timestamp AS t FROM init_log
  UNION ALL SELECT 'exec', StructField.CurrentDateTime, timestamp FROM exec_log
), l AS (SELECT log, c, t, date_diff('microsecond', c, timezone('UTC', t)) AS lag_us FROM r)
SELECT log, CAST(c AS DATE) AS day, count(*) AS rows,
  count(*) FILTER (WHERE lag_us > 3600000000) AS late_rows, count(*) FILTER (WHERE t IS NULL) AS no_time,
  CAST(trunc(max(lag_us) / 1000000) AS BIGINT) AS max_lag_seconds
FROM l GROUP BY log, CAST(c AS DATE)
