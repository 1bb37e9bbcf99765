WITH t AS (
  SELECT name, start_time, end_time,
    CASE WHEN regexp_full_match(start_time, '\d{2}:\d{2}:\d{2}') THEN
      CAST(split_part(start_time, ':', 1) AS INTEGER) * 3600 + CAST(split_part(start_time, ':', 2) AS INTEGER) * 60
      + CAST(split_part(start_time, ':', 3) AS INTEGER) END AS s,
    CASE WHEN regexp_full_match(end_time, '\d{2}:\d{2}:\d{2}') THEN
      CAST(split_part(end_time, ':', 1) AS INTEGER) * 3600 + CAST(split_part(end_time, ':', 2) AS INTEGER) * 60
      + CAST(split_part(end_time, ':', 3) AS INTEGER) END AS e
  FROM day_intervals
), f AS (
  SELECT s, e, lead(s) OVER (ORDER BY s, e) AS nxt FROM t WHERE s < e
)
SELECT * FROM (VALUES
  ('not_null:name', (SELECT count(*) FROM t WHERE name IS NULL)),
  ('not_null:start_time', (SELECT count(*) FROM t WHERE start_time IS NULL)),
  ('not_null:end_time', (SELECT count(*) FROM t WHERE end_time IS NULL)),
  ('unique:name', (SELECT count(*) FROM (SELECT name FROM t WHERE name IS NOT NULL GROUP BY 1 HAVING count(*) > 1))),
  ('exclusive_ranges', (SELECT count(*) FROM f WHERE s >= e OR (nxt IS NOT NULL AND e >= nxt))),
  ('wrapping_bands', (SELECT CASE WHEN count(*) > 1 THEN 1 ELSE 0 END FROM t WHERE s > e))
) AS v("check", failures)
