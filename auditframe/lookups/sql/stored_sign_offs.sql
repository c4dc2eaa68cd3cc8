SELECT 'component' AS kind, component_id AS source_id, decided_by AS signed_by,
       decision_date AS signed_on
FROM dashboard
UNION ALL
SELECT 'payment', payment_id, payment_approved_by, decision_date FROM payments
