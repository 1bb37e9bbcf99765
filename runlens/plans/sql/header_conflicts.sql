SELECT * FROM (
  SELECT StructField.Id AS Id,
    count(DISTINCT StructField.Name) + max(CASE WHEN StructField.Name IS NULL THEN 1 ELSE 0 END) AS names,
    count(DISTINCT StructField.Version) + max(CASE WHEN StructField.Version IS NULL THEN 1 ELSE 0 END) AS versions,
    count(DISTINCT StructField.StartDate) + max(CASE WHEN StructField.StartDate IS NULL THEN 1 ELSE 0 END) AS start_dates,
    count(DISTINCT StructField.EndDate) + max(CASE WHEN StructField.EndDate IS NULL THEN 1 ELSE 0 END) AS end_dates
  FROM init_log GROUP BY StructField.Id)
WHERE names > 1 OR versions > 1 OR start_dates > 1 OR end_dates > 1
