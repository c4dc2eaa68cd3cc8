SELECT * REPLACE (upper(rtrim(payment_approved_by, ' ')) AS employee,
                  'Akceptacja Payment Requesta' AS category)
FROM {{audit/pool_second_approval}}
