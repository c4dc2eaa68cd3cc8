SELECT employee, component_id, decision_date, audit_role
FROM dashboard JOIN {{audit/audit_roster}} ON employee = upper(rtrim(component_registered_by, ' '))
WHERE upper(rtrim(component_status, ' ')) = 'REFUSED' AND decision_date IS NOT NULL
