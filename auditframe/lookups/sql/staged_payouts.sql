SELECT payment_id, decision_date, payout_amount FROM {{audit/paid_out}}
