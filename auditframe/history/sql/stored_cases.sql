SELECT id, period, upper(rtrim(employee, ' ')) AS employee,
       upper(rtrim(claim_no, ' ')) AS claim_no, upper(rtrim(claim_type, ' ')) AS claim_type,
       CASE upper(rtrim(category, ' '))
           WHEN 'FAST TRACK' THEN 'fast_track'
           WHEN 'ODMOWA' THEN 'refusal'
           WHEN 'AKCEPTACJA NA DRUGĄ RĘKĘ' THEN 'second_approval'
           WHEN 'AKCEPTACJA PAYMENT REQUESTA' THEN 'approval'
           WHEN 'OPINIA MEDYCZNA' THEN 'medical_opinion'
       END AS pool
FROM audit_history
