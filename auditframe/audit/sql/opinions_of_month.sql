SELECT 201909 AS period, upper(rtrim(opinion_user_code, ' ')) AS employee, business_line, claim_no,
       contract_no, contract_type, agreement_type, claim_type, claim_status, component_status,
       '' AS payment_status, CAST(NULL AS DECIMAL(18, 2)) AS requested_amount,
       component_registered_by, opinion_user_code AS decided_by,
       CAST(NULL AS VARCHAR) AS payment_registered_by, CAST(NULL AS VARCHAR) AS payment_approved_by,
       'Opinia medyczna' AS category, opinion_id AS candidate_id, medical_decision
FROM {{audit/traced_opinions}}
WHERE medical_opinion_date BETWEEN DATE '2019-09-01' AND DATE '2019-09-30'
