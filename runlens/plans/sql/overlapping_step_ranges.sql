WITH d AS (SELECT DISTINCT StructField AS s, timestamp FROM exec_log WHERE StructField.Event.EndDateTime IS NOT NULL),
r AS (SELECT s.Id AS Id, s.Event.Name AS step, s.Event.StartDateTime AS "start", s.Event.EndDateTime AS "end" FROM d),
n AS (SELECT *, lead("start") OVER (PARTITION BY Id ORDER BY "start", "end") AS next_start FROM r)
SELECT Id, step, "start", "end", next_start FROM n
WHERE "start" >= "end" OR (next_start IS NOT NULL AND "end" >= next_start)
