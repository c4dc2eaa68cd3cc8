SELECT DISTINCT opinion_id, component_id, customer_contract_id, claim_id, reported_date, claim_no
FROM medical_decisions
JOIN components USING (component_id)
JOIN customer_contracts USING (customer_contract_id)
JOIN claims USING (claim_id)
JOIN dashboard USING (component_id)
