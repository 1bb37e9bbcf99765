WITH h AS (
  SELECT StructField.Id AS Id, StructField.Name AS header_name FROM init_log
  QUALIFY row_number() OVER (PARTITION BY StructField.Id ORDER BY StructField.CurrentDateTime, StructField.Name NULLS LAST,
    StructField.Version NULLS LAST, StructField.StartDate NULLS LAST, StructField.EndDate NULLS LAST) = 1
)
SELECT h.Id, h.header_name, x.StructField.Name AS exec_name, count(*) AS rows
FROM exec_log x JOIN h ON x.StructField.Id = h.Id
WHERE x.StructField.Name IS DISTINCT FROM h.header_name
GROUP BY h.Id, h.header_name, x.StructField.Name
