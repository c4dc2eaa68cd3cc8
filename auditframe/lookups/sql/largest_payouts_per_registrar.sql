SELECT upper(rtrim(payment_registered_by, ' ')) AS employee, payment_id, payout_amount,
       CAST(row_number() OVER (PARTITION BY employee ORDER BY payout_amount DESC, payment_id)
            AS INTEGER) AS rank
FROM (SELECT DISTINCT * FROM payments)
WHERE payment_registered_by IS NOT NULL AND payout_amount IS NOT NULL
QUALIFY rank <= 2
