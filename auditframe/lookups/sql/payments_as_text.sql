SELECT CAST(payment_id AS VARCHAR) AS payment_id,
       CAST(requested_amount AS VARCHAR) AS requested_amount,
       CAST(strftime(decision_date, '%Y%m%d') AS INTEGER) AS decision_day
FROM payments
