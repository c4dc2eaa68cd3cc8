WITH strata AS (
    SELECT pool, claim_type, count(*) AS candidates
    FROM {{audit/candidate_pools}} JOIN {{audit/audit_roster}} USING (employee)
    WHERE period = 201909
    GROUP BY ALL
), reviews AS (
    SELECT * FROM {{history/stored_cases}} JOIN {{history/verdicts}} USING (id) WHERE period < 201909
)
SELECT s.*, count(bad) AS reviewed, count(*) FILTER (bad) AS mishandled,
       (mishandled + 1) / (reviewed + 2) AS expected_rate
FROM strata s LEFT JOIN reviews r ON r.pool = s.pool AND r.claim_type IS NOT DISTINCT FROM s.claim_type
GROUP BY s.pool, s.claim_type, s.candidates
