SELECT component_id, decision_date, component_status, decided_by
FROM dashboard
WHERE decision_date BETWEEN DATE '2019-09-01' AND DATE '2019-09-30'
