WITH r AS (
  SELECT 'init' AS log, StructField.Id AS Id, StructField.Event.Status AS status FROM init_log
  UNION ALL SELECT 'exec', StructField.Id, StructField.Event.Status FROM exec_log
)
SELECT log, status, count(*) AS rows, count(DISTINCT Id) AS runs FROM r
WHERE status IS NULL OR status NOT IN ('start', 'success', 'fail')
GROUP BY log, status
