-- No fixed quota exceeds 2, so a second turn happens only in a pool of a single claim type.
WITH eligible AS (
    SELECT *,
           CASE pool WHEN 'fast_track' THEN 2
                     WHEN 'refusal' THEN if(audit_role = 'regular', 2, 1)
                     WHEN 'second_approval' THEN if(audit_role = 'regular', 1, 0)
                     WHEN 'medical_opinion' THEN if(audit_role = 'regular', 0, 2) END AS quota,
           count(*) OVER (PARTITION BY employee, pool, claim_type) AS of_type,
           count(DISTINCT [claim_type]) OVER (PARTITION BY employee, pool) AS type_count
    FROM {{audit/candidate_pools}} JOIN {{audit/audit_roster}} USING (employee)
    WHERE period = 201909
)
SELECT pool, candidate_id, employee, claim_type,
       if(type_count = 1, least(quota, of_type), quota / type_count) / of_type AS probability
FROM eligible
WHERE quota > 0
