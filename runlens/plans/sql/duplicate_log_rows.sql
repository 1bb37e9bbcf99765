WITH p AS (
  SELECT 'init' AS log, StructField AS r, timestamp, count(*) AS n FROM init_log GROUP BY ALL
  UNION ALL
  SELECT 'exec', to_json(StructField)::VARCHAR, timestamp, count(*) FROM exec_log GROUP BY ALL
), q AS (SELECT log, r::VARCHAR AS r, count(*) AS pairs, sum(n) AS n FROM p GROUP BY ALL)
SELECT log, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_reports,
  CAST(sum(n) - sum(pairs) AS BIGINT) AS exact_extra, CAST(sum(pairs) - count(*) AS BIGINT) AS resent_extra
FROM q GROUP BY log
