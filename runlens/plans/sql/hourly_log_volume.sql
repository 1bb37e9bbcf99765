WITH r AS (
  SELECT 'init' AS log, StructField.Id AS Id, StructField.CurrentDateTime AS c, timestamp AS t FROM init_log
  UNION ALL SELECT 'exec', StructField.Id, StructField.CurrentDateTime, timestamp FROM exec_log
)
SELECT log, timezone('UTC', date_trunc('hour', timezone('UTC', t))) AS hour, count(*) AS rows, count(DISTINCT Id) AS runs,
  count(*) FILTER (WHERE date_diff('microsecond', c, timezone('UTC', t)) > 3600000000) AS late
FROM r GROUP BY log, timezone('UTC', date_trunc('hour', timezone('UTC', t)))
