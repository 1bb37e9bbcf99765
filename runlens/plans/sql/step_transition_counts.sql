WITH d AS (SELECT DISTINCT StructField AS s, timestamp FROM exec_log WHERE StructField.Event.EndDateTime IS NOT NULL),
r AS (SELECT s.Id AS Id, s.Event.Name AS step, s.Event.Status AS status, s.Event.StartDateTime AS st,
        s.Event.EndDateTime AS en FROM d),
p AS (SELECT step AS from_step, status AS from_status,
        lead(step) OVER w AS to_step, lead(status) OVER w AS to_status, lead(1) OVER w AS has_next
      FROM r WINDOW w AS (PARTITION BY Id ORDER BY en, st, step NULLS FIRST, status NULLS FIRST))
SELECT from_step, from_status, to_step, to_status, count(*) AS count FROM p WHERE has_next = 1
GROUP BY ALL
