WITH kept AS (SELECT * FROM {{audit/stored_counts}} WHERE period IS DISTINCT FROM 201908),
outputs AS (
    SELECT period, employee, stored_rows AS sample_rows, 0 AS summary_rows FROM kept
    UNION ALL
    SELECT period, upper(rtrim(employee, ' ')), 0, 1 FROM summary_history WHERE period <> 201908
    UNION ALL
    SELECT period, employee, total_cases, 1
    FROM {{audit/monthly_summaries}}
    WHERE period = 201908 AND NOT EXISTS (FROM kept WHERE stored_rows > 5)
)
SELECT period, employee,
       CAST(sum(sample_rows) AS BIGINT) AS sample_rows,
       CAST(sum(summary_rows) AS BIGINT) AS summary_rows
FROM outputs
GROUP BY period, employee
