WITH items (feed, person, label, id) AS (
    SELECT 'registered_components', component_registered_by, claim_type, component_id FROM dashboard
    UNION ALL
    SELECT 'decisions', decided_by, component_status, component_id
    FROM dashboard WHERE decision_date IS NOT NULL
    UNION ALL
    SELECT 'payment_requests', payment_registered_by, payment_status, payment_id FROM payments
    UNION ALL
    SELECT 'medical_opinions', opinion_user_code, medical_decision, opinion_id
    FROM medical_decisions
)
SELECT feed, upper(rtrim(person, ' ')) AS employee, upper(rtrim(label, ' ')) AS aspect,
       count(DISTINCT id) AS volume
FROM items
WHERE person IS NOT NULL
GROUP BY ALL
