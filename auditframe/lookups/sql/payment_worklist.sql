SELECT payment_id AS candidate_id, upper(rtrim(payment_registered_by, ' ')) AS employee,
       claim_no, requested_amount, 'Payment' AS category
FROM payments
