SELECT upper(rtrim(claim_no, ' ')) AS claim_no,
       CAST(sum(payout_amount) AS DECIMAL(28, 2)) AS total_payout
FROM (SELECT DISTINCT * FROM {{audit/paid_out}} WHERE claim_no IS NOT NULL)
GROUP BY 1
HAVING sum(payout_amount) > 10000
