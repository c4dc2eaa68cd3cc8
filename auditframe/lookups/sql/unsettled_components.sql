SELECT component_id, claim_no, component_status
FROM dashboard
WHERE upper(rtrim(component_status, ' ')) NOT IN ('PAIDOUT', 'REFUSED')
