SELECT period, registrar AS employee, business_line, claim_no, contract_no, contract_type,
       agreement_type, claim_type, claim_status, component_status, payment_status, requested_amount,
       component_registered_by, decided_by, payment_registered_by, payment_approved_by,
       'Fast Track' AS category, payment_id AS candidate_id
FROM {{audit/paid_out}}
WHERE decision_period = 201909 AND payout_amount <= 10000 AND registrar = approver
