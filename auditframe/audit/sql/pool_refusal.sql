SELECT period, upper(rtrim(component_registered_by, ' ')) AS employee, business_line, claim_no,
       contract_no, contract_type, agreement_type, claim_type, claim_status, component_status,
       '' AS payment_status, CAST(NULL AS DECIMAL(18, 2)) AS requested_amount,
       component_registered_by, decided_by, '' AS payment_registered_by, '' AS payment_approved_by,
       'Odmowa' AS category, component_id AS candidate_id
FROM dashboard
WHERE upper(rtrim(component_status, ' ')) = 'REFUSED'
  AND decision_date BETWEEN DATE '2019-09-01' AND DATE '2019-09-30'
  AND component_registered_by IS NOT NULL
