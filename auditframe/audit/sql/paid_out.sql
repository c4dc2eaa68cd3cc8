SELECT *,
       upper(rtrim(payment_registered_by, ' ')) AS registrar,
       upper(rtrim(payment_approved_by, ' ')) AS approver,
       CAST(strftime(decision_date, '%Y%m') AS INTEGER) AS decision_period
FROM payments
WHERE upper(rtrim(payment_status, ' ')) = 'PAID'
  AND upper(rtrim(component_status, ' ')) = 'PAIDOUT'
