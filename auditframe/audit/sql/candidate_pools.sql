SELECT pool, candidate_id, period, employee, claim_type, claim_no, count(*) AS copies
FROM {{audit/candidate_rows}}
GROUP BY ALL
