WITH r AS (
  SELECT 'init' AS log, StructField.Id AS Id FROM init_log
  UNION ALL SELECT 'exec', StructField.Id FROM exec_log
)
SELECT log, Id, count(*) AS rows FROM r WHERE Id IS NOT NULL GROUP BY log, Id HAVING count(*) > 1
