SELECT upper(rtrim(employee, ' ')) AS employee, count(*) AS copies
FROM staff
WHERE employee IS NOT NULL
GROUP BY 1
HAVING count(*) > 1
