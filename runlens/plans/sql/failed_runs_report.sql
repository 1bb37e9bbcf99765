WITH h AS (
  SELECT StructField.Id AS Id, StructField.Name AS feed, StructField.Version AS Version FROM init_log
  QUALIFY row_number() OVER (PARTITION BY StructField.Id ORDER BY StructField.CurrentDateTime, StructField.Name NULLS LAST,
    StructField.Version NULLS LAST, StructField.StartDate NULLS LAST, StructField.EndDate NULLS LAST) = 1
), r AS (
  SELECT StructField.Id AS Id, StructField.Event AS Event FROM init_log
  UNION ALL SELECT StructField.Id, StructField.Event FROM exec_log
), f AS (
  SELECT h.Id, h.feed, h.Version, r.Event.Name AS step, r.Event.StartDateTime AS started,
    r.Event.EndDateTime AS ended, r.Event.Traceback AS traceback
  FROM r JOIN h ON r.Id = h.Id WHERE r.Event.Status = 'fail'
)
SELECT Id, feed, Version, step, started, ended, traceback FROM f
QUALIFY row_number() OVER (PARTITION BY Id, step, started
  ORDER BY coalesce(ended, TIMESTAMP '0001-01-01 00:00:00') DESC, coalesce(traceback, '') DESC) = 1
