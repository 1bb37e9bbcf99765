WITH t AS (
  SELECT name, "interval",
    CASE WHEN regexp_full_match(start_time, '\d{2}:\d{2}:\d{2}') THEN
      CAST(split_part(start_time, ':', 1) AS INTEGER) * 3600 + CAST(split_part(start_time, ':', 2) AS INTEGER) * 60
      + CAST(split_part(start_time, ':', 3) AS INTEGER) END AS start_s,
    CASE WHEN regexp_full_match(end_time, '\d{2}:\d{2}:\d{2}') THEN
      CAST(split_part(end_time, ':', 1) AS INTEGER) * 3600 + CAST(split_part(end_time, ':', 2) AS INTEGER) * 60
      + CAST(split_part(end_time, ':', 3) AS INTEGER) END AS end_s
  FROM day_intervals
)
SELECT name, "interval", start_s, end_s, start_s > end_s AS wraps FROM t
