SELECT StructField.Id AS Id, StructField.Event.Name AS step, count(DISTINCT StructField.Event.StartDateTime) AS attempts,
  arg_max_null(StructField.Event.Status, (StructField.Event.StartDateTime, coalesce(StructField.Event.EndDateTime, TIMESTAMP '0001-01-01'), coalesce(StructField.Event.Status, ''))) AS final_status
FROM exec_log GROUP BY StructField.Id, StructField.Event.Name
HAVING count(DISTINCT StructField.Event.StartDateTime) >= 2
