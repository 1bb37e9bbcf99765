WITH d AS (SELECT DISTINCT StructField AS s, timestamp FROM exec_log
           WHERE StructField.Event.Status = 'success' AND StructField.Event.Name IN ('LAST_EVENT', 'FINAL_EVENT')),
r AS (SELECT s.Name AS Name, s.EndDate AS EndDate,
        CASE WHEN json_type(s.Details, '$.rows') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(s.Details, '$.rows') AS BIGINT)
             WHEN json_type(s.Details, '$.rows.inserted') IN ('BIGINT', 'UBIGINT')
               THEN CAST(json_extract(s.Details, '$.rows.inserted') AS BIGINT) END AS loaded
      FROM d)
SELECT Name, EndDate, count(*) AS reports, CAST(coalesce(sum(loaded), 0) AS BIGINT) AS loaded_rows,
  count(*) FILTER (WHERE loaded IS NULL) AS unknown
FROM r GROUP BY Name, EndDate
