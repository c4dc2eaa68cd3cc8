SELECT 'claim' AS kind, claim_id AS source_id, CAST(NULL AS VARCHAR) AS user_key,
       CAST(reported_date AS TIMESTAMP) AS happened_at
FROM claims
UNION ALL
SELECT 'opinion', opinion_id, opinion_user_code, medical_opinion_date FROM medical_decisions
UNION ALL
SELECT 'payment', payment_id, payment_registered_by, loaded_at FROM payments
