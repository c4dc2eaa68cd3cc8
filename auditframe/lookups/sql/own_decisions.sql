SELECT component_id, component_registered_by, decided_by
FROM dashboard
WHERE upper(rtrim(component_registered_by, ' ')) = upper(rtrim(decided_by, ' '))
