SELECT payment_id, payout_amount, payment_approved_by FROM payments WHERE payout_amount > 10000
