WITH r AS (SELECT batch_id, record_id, target_log, CASE
    WHEN id IS NULL OR length(id) = 0 THEN 1
    WHEN name IS NULL THEN 2
    WHEN event_name IS NULL THEN 3
    WHEN event_status IS NULL THEN 4
    WHEN (target_log = 'init' AND (version IS NULL OR length(version) > 14))
      OR (target_log IS DISTINCT FROM 'init' AND length(version) > 14) THEN 5
    WHEN (start_date IS NULL AND target_log = 'init')
      OR (start_date IS NOT NULL AND NOT (regexp_full_match(start_date, '\d{4}-\d{2}-\d{2}') AND TRY_CAST(start_date AS DATE) IS NOT NULL))
      OR end_date IS NULL
      OR NOT (regexp_full_match(end_date, '\d{4}-\d{2}-\d{2}') AND TRY_CAST(end_date AS DATE) IS NOT NULL) THEN 6
    WHEN current_datetime IS NULL OR event_start IS NULL
      OR NOT (regexp_full_match(current_datetime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z')
              AND TRY_CAST(replace(replace(current_datetime, 'T', ' '), 'Z', '') AS TIMESTAMP) IS NOT NULL)
      OR NOT (regexp_full_match(event_start, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z')
              AND TRY_CAST(replace(replace(event_start, 'T', ' '), 'Z', '') AS TIMESTAMP) IS NOT NULL)
      OR (event_end IS NOT NULL AND NOT (regexp_full_match(event_end, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z')
              AND TRY_CAST(replace(replace(event_end, 'T', ' '), 'Z', '') AS TIMESTAMP) IS NOT NULL)) THEN 7
    WHEN details IS NOT NULL AND NOT coalesce(json_valid(details), false) THEN 8
  END AS rule FROM log_landing),
per_record AS (
  SELECT batch_id, record_id, max(CASE WHEN rule IS NULL THEN 0 ELSE 1 END) AS bad,
    min(target_log) AS t_min, max(target_log) AS t_max
  FROM r GROUP BY batch_id, record_id
)
SELECT batch_id, min(t_min) AS target_log, count(*) AS records,
  coalesce(min(t_min) IN ('init', 'exec') AND min(t_min) = max(t_max), false) AND sum(bad) = 0 AS appended,
  CAST(sum(bad) AS BIGINT) AS bad_records
FROM per_record GROUP BY batch_id
