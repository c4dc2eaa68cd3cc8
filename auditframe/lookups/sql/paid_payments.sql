SELECT payment_id, claim_no, payout_amount FROM {{audit/paid_out}}
