WITH i AS (SELECT DISTINCT StructField AS s, timestamp FROM init_log),
e AS (SELECT DISTINCT StructField AS s, timestamp FROM exec_log),
r AS (SELECT s.Id AS Id, s.Name AS Name, s.CurrentDateTime AS c, s.Event AS Event FROM i
      UNION ALL SELECT s.Id, s.Name, s.CurrentDateTime, s.Event FROM e),
f AS (SELECT *, list_filter(list_transform(string_split(Event.Traceback, chr(10)),
                  lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS lines
      FROM r WHERE Event.Status = 'fail' AND Event.Traceback <> ''),
s AS (SELECT *, lines[-1] AS signature FROM f WHERE len(lines) > 0)
SELECT signature, count(*) AS failures, count(DISTINCT Id) AS runs, count(DISTINCT Name) AS feeds,
  min(c) AS first_seen, max(c) AS last_seen
FROM s GROUP BY signature
