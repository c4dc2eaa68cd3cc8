WITH usage AS (
    SELECT period, employee, stored_rows, 0 AS new_rows FROM {{audit/stored_counts}}
    UNION ALL
    SELECT period, employee, 0, total_cases FROM {{audit/monthly_summaries}} WHERE period = 201906
)
SELECT period, employee,
       CAST(sum(stored_rows) AS BIGINT) AS stored_rows,
       CAST(sum(new_rows) AS BIGINT) AS new_rows,
       CAST(sum(stored_rows + new_rows) - 5 AS BIGINT) AS excess
FROM usage
GROUP BY period, employee
HAVING excess > 0
