SELECT id, period, employee, pool, count(candidate_id) AS matches,
       CASE WHEN period IS NULL OR employee IS NULL OR pool IS NULL OR claim_no IS NULL
                THEN 'unverifiable'
            WHEN count(candidate_id) > 0 THEN 'confirmed'
            ELSE 'not_in_pool' END AS verdict
FROM {{history/stored_cases}}
LEFT JOIN {{audit/candidate_pools}} USING (period, employee, pool, claim_no)
GROUP BY id, period, employee, pool, claim_no
