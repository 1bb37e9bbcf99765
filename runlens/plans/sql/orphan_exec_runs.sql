SELECT StructField.Id AS Id, arg_min_null(StructField.Name, (StructField.CurrentDateTime, coalesce(StructField.Name, ''))) AS Name, count(*) AS exec_rows,
  min(StructField.CurrentDateTime) AS first_seen, max(StructField.CurrentDateTime) AS last_seen
FROM exec_log
WHERE StructField.Id NOT IN (SELECT StructField.Id FROM init_log WHERE StructField.Id IS NOT NULL)
GROUP BY StructField.Id
