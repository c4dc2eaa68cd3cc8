SELECT DISTINCT payment_id, decision_period AS period, registrar AS employee, payout_amount,
       CASE WHEN decision_date IS NULL THEN 'no_date'
            WHEN payout_amount IS NULL THEN 'no_payout'
            WHEN registrar IS NULL OR approver IS NULL THEN 'no_user'
            WHEN payout_amount > 10000 AND registrar = approver THEN 'large_self_approved'
            WHEN payout_amount <= 10000 AND registrar <> approver THEN 'small_two_person'
       END AS reason
FROM {{audit/paid_out}}
WHERE reason IS NOT NULL
