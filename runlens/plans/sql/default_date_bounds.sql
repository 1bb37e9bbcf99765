SELECT DATE '2026-08-29' AS yesterday, DATE '2026-08-31' AS tomorrow, DATE '1970-01-01' AS infinity_past,
  DATE '9999-12-31' AS infinity_future, 'DEFAULT' AS default_string
FROM (SELECT count(*) FROM init_log)
