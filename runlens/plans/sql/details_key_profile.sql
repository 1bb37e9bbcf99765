WITH r AS (
  SELECT 'init' AS log, StructField.Details AS d FROM init_log
  UNION ALL SELECT 'exec', StructField.Details FROM exec_log
), k AS (
  SELECT log, unnest(json_keys(d)) AS key, d FROM r WHERE json_type(d) = 'OBJECT'
), typed AS (
  SELECT log, key,
    CASE json_type(d, '$."' || replace(key, '"', '\"') || '"')
      WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
      WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS type
  FROM k
  UNION ALL
  SELECT log, '<none>' AS key,
    CASE WHEN d IS NULL THEN 'missing' ELSE CASE json_type(d)
      WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
      WHEN 'ARRAY' THEN 'array' ELSE 'number' END END AS type
  FROM r WHERE d IS NULL OR json_type(d) <> 'OBJECT'
)
SELECT log, key, type, count(*) AS rows FROM typed GROUP BY ALL
