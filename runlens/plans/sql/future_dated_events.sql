WITH r AS (
  SELECT 'init' AS log, StructField.Id AS Id, StructField.Name AS Name, StructField.CurrentDateTime AS c,
    greatest(StructField.CurrentDateTime, StructField.Event.StartDateTime, StructField.Event.EndDateTime) AS g
  FROM init_log
  UNION ALL
  SELECT 'exec', StructField.Id, StructField.Name, StructField.CurrentDateTime,
    greatest(StructField.CurrentDateTime, StructField.Event.StartDateTime, StructField.Event.EndDateTime)
  FROM exec_log
)
SELECT log, Id, Name, c AS CurrentDateTime, date_sub('second', TIMESTAMP '2026-08-30 00:00:00', g) AS ahead_seconds
FROM r WHERE g > TIMESTAMP '2026-08-30 00:00:00'
