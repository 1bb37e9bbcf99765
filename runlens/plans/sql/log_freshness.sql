WITH n AS (
  SELECT 'init_log' AS log, max(timestamp) AS newest, 10 AS warn_days, 20 AS error_days FROM init_log
  UNION ALL SELECT 'exec_log', max(timestamp), 150, 200 FROM exec_log
), a AS (
  SELECT *, epoch_us(TIMESTAMP '2026-08-30 00:00:00') - epoch_us(timezone('UTC', newest)) AS age_us FROM n
)
SELECT log, newest, CAST(trunc(age_us / 1000000) AS BIGINT) AS age_seconds,
  CASE WHEN newest IS NULL OR age_us > error_days * 86400000000 THEN 'error'
       WHEN age_us > warn_days * 86400000000 THEN 'warn' ELSE 'pass' END AS grade
FROM a
