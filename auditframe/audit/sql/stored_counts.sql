SELECT period, upper(rtrim(employee, ' ')) AS employee, count(*) AS stored_rows
FROM audit_history
GROUP BY 1, 2
