SELECT upper(rtrim(employee, ' ')) AS employee,
       CASE WHEN bool_or(is_medical) THEN 'medical' ELSE 'regular' END AS audit_role
FROM roster_keys
WHERE upper(rtrim(roster_keys.employee, ' '))
      IN (SELECT upper(rtrim(staff.employee, ' ')) FROM staff)
GROUP BY 1
