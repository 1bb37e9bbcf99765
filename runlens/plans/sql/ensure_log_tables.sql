SELECT 'init_log' AS log, false AS created, count(*) AS row_count FROM init_log
UNION ALL SELECT 'exec_log', false, count(*) FROM exec_log
