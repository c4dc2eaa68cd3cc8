WITH trials AS (
    SELECT DISTINCT payment_id, decision_period, payout_amount, registrar = approver AS alone,
           unnest([5000, 10000, 20000, 50000]) AS payout_limit
    FROM {{audit/paid_out}}
    WHERE decision_date IS NOT NULL AND payout_amount IS NOT NULL
      AND registrar IS NOT NULL AND approver IS NOT NULL
)
SELECT decision_period AS period, payout_limit,
       count(*) FILTER (payout_amount <= payout_limit AND alone) AS fast_track,
       count(*) FILTER (payout_amount <= payout_limit AND NOT alone) AS small_two_person,
       count(*) FILTER (payout_amount > payout_limit AND alone) AS large_self_approved,
       count(*) FILTER (payout_amount > payout_limit AND NOT alone) AS second_approval
FROM trials
GROUP BY 1, 2
