SELECT period, upper(rtrim(employee, ' ')) AS employee, count(*) AS copies,
       min(id) AS first_id, max(id) AS last_id
FROM summary_history
GROUP BY 1, 2
HAVING count(*) > 1
