SELECT *, upper(rtrim(employee, ' ')) AS employee_key
FROM (
    SELECT * FROM staff
    UNION ALL BY NAME
    SELECT * FROM roster_keys k
    ANTI JOIN staff s ON upper(rtrim(k.employee, ' ')) = upper(rtrim(s.employee, ' '))
)
