WITH r AS (
  SELECT 'init' AS log, StructField.CurrentDateTime AS c, timestamp AS t FROM init_log
  UNION ALL SELECT 'exec', StructField.CurrentDateTime, timestamp FROM exec_log
),
x AS (SELECT log, CAST(c AS DATE) AS day, date_diff('microsecond', c, timezone('UTC', t)) / 1e6 AS lag
      FROM r WHERE t IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY log, day ORDER BY lag) AS rk,
        count(*) OVER (PARTITION BY log, day) AS n FROM x)
SELECT log, day, count(*) AS rows,
  max(CASE WHEN rk = ceil(0.5 * n) THEN lag END) AS p50_s,
  max(CASE WHEN rk = ceil(0.99 * n) THEN lag END) AS p99_s,
  max(lag) AS max_s
FROM k GROUP BY log, day
