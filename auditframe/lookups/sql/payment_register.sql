SELECT decision_date, payment_id, payout_amount,
       row_number() OVER (ORDER BY decision_date NULLS FIRST, payment_id) AS line_no
FROM payments
