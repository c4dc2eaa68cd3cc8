SELECT payment_id,
       upper(rtrim(payment_registered_by, ' ')) = upper(rtrim(payment_approved_by, ' '))
           AS self_approved
FROM payments
WHERE payment_registered_by IS NOT NULL AND payment_approved_by IS NOT NULL
