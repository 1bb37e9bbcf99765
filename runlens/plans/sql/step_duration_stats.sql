WITH i AS (SELECT DISTINCT StructField AS s, timestamp FROM init_log),
e AS (SELECT DISTINCT StructField AS s, timestamp FROM exec_log),
r AS (SELECT s.Id AS Id, s.Name AS Name, s.Event AS Event FROM i
      UNION ALL SELECT s.Id, s.Name, s.Event FROM e),
a AS (
  SELECT Id, Event.Name AS step, Event.StartDateTime AS started, max(Event.EndDateTime) AS ended,
    arg_max_null(Name, (Event.EndDateTime, coalesce(Name, ''))) AS Name
  FROM r WHERE Event.EndDateTime IS NOT NULL
  GROUP BY Id, Event.Name, Event.StartDateTime
),
x AS (SELECT Name, step, date_diff('microsecond', started, ended) / 1e6 AS d FROM a),
k AS (SELECT *, row_number() OVER (PARTITION BY Name, step ORDER BY d) AS rk,
        count(*) OVER (PARTITION BY Name, step) AS n FROM x)
SELECT Name, step, count(*) AS attempts, min(d) AS min_s, max(d) AS max_s, avg(d) AS mean_s,
  max(CASE WHEN rk = ceil(0.5 * n) THEN d END) AS median_s,
  max(CASE WHEN rk = ceil(0.95 * n) THEN d END) AS p95_s
FROM k GROUP BY Name, step
