SELECT *
FROM (
    SELECT opinion_id, m.component_id, upper(rtrim(opinion_user_code, ' ')) AS employee,
           CASE WHEN medical_opinion_date IS NULL THEN 'no_date'
                WHEN c.component_id IS NULL THEN 'no_component'
                WHEN k.customer_contract_id IS NULL THEN 'no_contract'
                WHEN claims.claim_id IS NULL THEN 'no_claim'
                WHEN m.component_id NOT IN (SELECT component_id FROM dashboard) THEN 'no_dashboard'
                WHEN opinion_user_code IS NULL OR registration_user_code IS NULL THEN 'no_user'
                WHEN employee = upper(rtrim(registration_user_code, ' ')) THEN 'own_component'
           END AS reason
    FROM medical_decisions m
    LEFT JOIN components c ON c.component_id = m.component_id
    LEFT JOIN customer_contracts k ON k.customer_contract_id = c.customer_contract_id
    LEFT JOIN claims ON claims.claim_id = k.claim_id
)
WHERE reason IS NOT NULL
