WITH cases AS (
    SELECT upper(rtrim(claim_no, ' ')) AS claim_no, id, payment_id, component_id, opinion_id
    FROM audit_history LEFT JOIN audit_case_links USING (id)
    WHERE claim_no IS NOT NULL
),
raw (claim_no, kind, source_id, event_date, status, person, payout_amount) AS (
    SELECT claim_no, 'payment', payment_id, decision_date, payment_status, payment_approved_by,
           payout_amount
    FROM payments
    UNION
    SELECT claim_no, 'component', component_id, decision_date, component_status, decided_by, NULL
    FROM dashboard
    UNION
    SELECT claim_no, 'opinion', opinion_id, medical_opinion_date, medical_decision,
           opinion_user_code, NULL
    FROM medical_decisions JOIN dashboard USING (component_id)
),
records AS (
    SELECT c.claim_no, kind, source_id, event_date, upper(rtrim(status, ' ')) AS status,
           upper(rtrim(person, ' ')) AS person, payout_amount,
           count(*) FILTER (source_id = CASE kind
               WHEN 'payment' THEN payment_id WHEN 'component' THEN component_id ELSE opinion_id
           END) > 0 AS drawn
    FROM raw JOIN cases c ON c.claim_no = upper(rtrim(raw.claim_no, ' '))
    GROUP BY ALL
),
files AS (
    SELECT claim_no, list(
        struct_pack(kind, source_id, event_date, status, person, payout_amount, drawn)
        ORDER BY event_date NULLS LAST, kind, source_id
    ) AS entries
    FROM records
    GROUP BY claim_no
)
SELECT claim_no, audit_ids, coalesce(entries, []) AS entries
FROM (SELECT claim_no, list(id ORDER BY id) AS audit_ids FROM cases GROUP BY claim_no)
LEFT JOIN files USING (claim_no)
