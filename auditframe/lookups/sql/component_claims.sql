SELECT component_id, customer_contract_id, claim_id
FROM components JOIN customer_contracts USING (customer_contract_id)
