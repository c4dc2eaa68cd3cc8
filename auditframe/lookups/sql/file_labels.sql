SELECT component_id, claim_no || ' / ' || contract_no AS label FROM dashboard
