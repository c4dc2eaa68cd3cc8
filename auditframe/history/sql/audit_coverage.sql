WITH counts AS (
    SELECT period, claim_type, count(*) FILTER (NOT drawn) AS candidates,
           count(*) FILTER (drawn) AS draws
    FROM (SELECT period, claim_type, true AS drawn FROM {{history/stored_cases}}
          UNION ALL
          SELECT period, claim_type, false FROM {{audit/candidate_pools}})
    WHERE period IN (SELECT period FROM audit_history)
    GROUP BY period, claim_type
)
SELECT *, draws / nullif(candidates, 0) AS coverage,
       draws / sum(draws) OVER (PARTITION BY period) AS sample_share
FROM counts
