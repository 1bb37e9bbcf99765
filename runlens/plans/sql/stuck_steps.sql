SELECT StructField.Id AS Id,
  min(StructField.Name) FILTER (WHERE StructField.Event.Status = 'start') AS Name,
  StructField.Event.Name AS step, StructField.Event.StartDateTime AS started,
  date_sub('second', StructField.Event.StartDateTime, TIMESTAMP '2026-08-30 00:00:00') AS waited_seconds
FROM exec_log
GROUP BY StructField.Id, StructField.Event.Name, StructField.Event.StartDateTime
HAVING count(*) FILTER (WHERE StructField.Event.Status = 'start') > 0
   AND count(StructField.Event.EndDateTime) = 0
   AND date_diff('microsecond', StructField.Event.StartDateTime, TIMESTAMP '2026-08-30 00:00:00') > 3600000000
