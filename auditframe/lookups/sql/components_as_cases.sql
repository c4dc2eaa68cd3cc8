SELECT business_line, claim_no, contract_no, contract_type, agreement_type, claim_type,
       claim_status, component_status, '' AS payment_status,
       CAST(NULL AS DECIMAL(18, 2)) AS requested_amount, component_registered_by, decided_by,
       '' AS payment_registered_by, '' AS payment_approved_by, component_id
FROM dashboard
