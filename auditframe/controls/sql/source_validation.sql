WITH records AS (
    SELECT 'payments' AS source_table, payment_id AS source_id, payment_registered_by AS case_owner,
           decision_date IS NULL
               AND upper(rtrim(component_status, ' ')) IN ('PAIDOUT', 'REFUSED') AS no_date,
           payout_amount IS NULL AS no_payout,
           [business_line, claim_no, contract_no, contract_type, agreement_type, claim_type,
            claim_status, component_status, component_registered_by, decided_by, payment_status,
            payment_registered_by, payment_approved_by] AS texts
    FROM payments
    UNION ALL
    SELECT 'dashboard', component_id, component_registered_by,
           decision_date IS NULL AND upper(rtrim(component_status, ' ')) IN ('PAIDOUT', 'REFUSED'),
           false,
           [business_line, claim_no, contract_no, contract_type, agreement_type, claim_type,
            claim_status, component_status, component_registered_by, decided_by]
    FROM dashboard
    UNION ALL
    SELECT 'medical_decisions', opinion_id, opinion_user_code, medical_opinion_date IS NULL, false,
           [opinion_user_code, medical_decision]
    FROM medical_decisions
),
checks AS (
    SELECT source_table, source_id, copies,
           unnest(['repeated', 'no_date', 'no_owner', 'no_payout', 'too_long']) AS issue,
           unnest([copies > 1, no_date, coalesce(rtrim(case_owner, ' '), '') = '', no_payout,
                   list_max([length(rtrim(text, ' ')) FOR text IN texts]) > 100]) AS found
    FROM (SELECT *, count(*) AS copies FROM records GROUP BY ALL)
)
SELECT source_table, source_id, issue, copies FROM checks WHERE found
