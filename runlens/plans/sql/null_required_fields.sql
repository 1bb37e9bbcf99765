WITH r AS (
  SELECT 'init' AS log, StructField.Id AS Id, StructField.CurrentDateTime AS c, list_filter([
    CASE WHEN StructField.Id IS NULL THEN 'Id' END, CASE WHEN StructField.Name IS NULL THEN 'Name' END,
    CASE WHEN StructField.Version IS NULL THEN 'Version' END, CASE WHEN StructField.StartDate IS NULL THEN 'StartDate' END,
    CASE WHEN StructField.EndDate IS NULL THEN 'EndDate' END,
    CASE WHEN StructField.CurrentDateTime IS NULL THEN 'CurrentDateTime' END,
    CASE WHEN StructField.Event IS NULL THEN 'Event' END, CASE WHEN StructField.Event.Name IS NULL THEN 'Event.Name' END,
    CASE WHEN StructField.Event.StartDateTime IS NULL THEN 'Event.StartDateTime' END,
    CASE WHEN StructField.Event.Status IS NULL THEN 'Event.Status' END], lambda x: x IS NOT NULL) AS fields
  FROM init_log
  UNION ALL
  SELECT 'exec', StructField.Id, StructField.CurrentDateTime, list_filter([
    CASE WHEN StructField.Id IS NULL THEN 'Id' END, CASE WHEN StructField.Name IS NULL THEN 'Name' END,
    CASE WHEN StructField.CurrentDateTime IS NULL THEN 'CurrentDateTime' END,
    CASE WHEN StructField.EndDate IS NULL THEN 'EndDate' END,
    CASE WHEN StructField.Event IS NULL THEN 'Event' END, CASE WHEN StructField.Event.Name IS NULL THEN 'Event.Name' END,
    CASE WHEN StructField.Event.StartDateTime IS NULL THEN 'Event.StartDateTime' END,
    CASE WHEN StructField.Event.Status IS NULL THEN 'Event.Status' END], lambda x: x IS NOT NULL)
  FROM exec_log
)
SELECT log, Id, c AS CurrentDateTime, list_sort(fields) AS fields FROM r WHERE len(fields) > 0
