WITH r AS (
  SELECT StructField.Id AS Id, StructField.Event AS Event FROM init_log
  UNION ALL SELECT StructField.Id, StructField.Event FROM exec_log
), a AS (
  SELECT Id, Event.Name AS step, Event.StartDateTime AS started, max(Event.EndDateTime) AS ended,
    arg_max_null(Event.Status, (coalesce(Event.EndDateTime, TIMESTAMP '0001-01-01'), coalesce(Event.Status, ''))) AS outcome
  FROM r GROUP BY Id, Event.Name, Event.StartDateTime
), n AS (
  SELECT *, row_number() OVER (PARTITION BY Id ORDER BY started NULLS LAST, step NULLS LAST) AS attempt_no FROM a
)
SELECT Id, CAST(attempt_no AS BIGINT) AS attempt_no, step, started, ended, outcome,
  date_diff('microsecond', started, ended) / 1e6 AS duration_s,
  date_diff('microsecond', lag(ended) OVER (PARTITION BY Id ORDER BY attempt_no), started) / 1e6 AS gap_s
FROM n
