SELECT d.* EXCLUDE (loaded_at), m.* EXCLUDE (component_id)
FROM medical_decisions m
JOIN components c ON c.component_id = m.component_id
JOIN customer_contracts k ON k.customer_contract_id = c.customer_contract_id
JOIN claims ON claims.claim_id = k.claim_id
JOIN dashboard d ON d.component_id = m.component_id
WHERE upper(rtrim(m.opinion_user_code, ' ')) <> upper(rtrim(c.registration_user_code, ' '))
