SELECT employee, audit_role, count(id) AS cases
FROM {{audit/audit_roster}} LEFT JOIN {{history/stored_cases}} USING (employee)
GROUP BY employee, audit_role
