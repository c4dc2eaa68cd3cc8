SELECT decision_period AS period, registrar AS employee, upper(rtrim(claim_no, ' ')) AS claim_no,
       count(*) AS payments, CAST(sum(payout_amount) AS DECIMAL(28, 2)) AS total_payout,
       min(decision_date) AS first_date, max(decision_date) AS last_date
FROM (SELECT DISTINCT * FROM {{audit/paid_out}})
WHERE claim_no IS NOT NULL AND decision_date IS NOT NULL
  AND payout_amount <= 10000 AND registrar = approver
GROUP BY 1, 2, 3
HAVING sum(payout_amount) > 10000
