WITH paid AS {{audit/paid_out}},
cases (pool, candidate_id, case_date, case_owner, claim_type, claim_no, loaded_at) AS (
    SELECT 'fast_track', payment_id, decision_date, registrar, claim_type, claim_no, loaded_at
    FROM paid WHERE payout_amount <= 10000 AND registrar = approver
    UNION ALL
    SELECT 'second_approval', payment_id, decision_date, registrar, claim_type, claim_no, loaded_at
    FROM paid WHERE payout_amount > 10000 AND registrar <> approver
    UNION ALL
    SELECT 'approval', payment_id, decision_date, approver, claim_type, claim_no, loaded_at
    FROM paid WHERE payout_amount > 10000 AND registrar <> approver
    UNION ALL
    SELECT 'refusal', component_id, decision_date, component_registered_by,
           claim_type, claim_no, loaded_at
    FROM dashboard WHERE upper(rtrim(component_status, ' ')) = 'REFUSED'
    UNION ALL
    SELECT 'medical_opinion', opinion_id, medical_opinion_date, opinion_user_code,
           claim_type, claim_no, loaded_at
    FROM {{audit/traced_opinions}}
)
SELECT pool, candidate_id,
       CAST(strftime(case_date, '%Y%m') AS INTEGER) AS period,
       upper(rtrim(case_owner, ' ')) AS employee,
       upper(rtrim(claim_type, ' ')) AS claim_type,
       upper(rtrim(claim_no, ' ')) AS claim_no,
       loaded_at
FROM cases
WHERE case_date IS NOT NULL AND case_owner IS NOT NULL
