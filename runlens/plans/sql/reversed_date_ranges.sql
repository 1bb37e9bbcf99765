SELECT DISTINCT StructField.Id AS Id, StructField.Name AS Name, StructField.Version AS Version,
  StructField.StartDate AS StartDate, StructField.EndDate AS EndDate,
  CAST(StructField.StartDate - StructField.EndDate AS INTEGER) AS days
FROM init_log WHERE StructField.StartDate > StructField.EndDate
