SELECT *
FROM (SELECT upper(rtrim(employee, ' ')) AS employee, display_name, team FROM staff)
SEMI JOIN {{history/stored_cases}} USING (employee)
