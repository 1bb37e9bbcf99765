SELECT job_title, CAST(salary AS BIGINT) AS salary FROM job_salary
