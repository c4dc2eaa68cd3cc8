SELECT registrar, approver, count(DISTINCT payment_id) AS approved
FROM {{audit/paid_out}}
WHERE payout_amount > 10000 AND registrar <> approver
GROUP BY registrar, approver
