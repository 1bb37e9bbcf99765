SELECT * FROM (VALUES
  ('not_null:job_title', (SELECT count(*) FROM job_salary WHERE job_title IS NULL)),
  ('not_null:salary', (SELECT count(*) FROM job_salary WHERE salary IS NULL)),
  ('unique:job_title', (SELECT count(*) FROM (SELECT job_title FROM job_salary WHERE job_title IS NOT NULL
                                             GROUP BY 1 HAVING count(*) > 1)))
) AS t("check", failures)
