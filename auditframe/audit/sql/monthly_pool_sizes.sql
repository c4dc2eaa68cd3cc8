-- Every roster employee in every month of 2019 and in any other month with a candidate.
WITH candidates AS {{audit/candidate_pools}},
months AS (
    SELECT period FROM candidates UNION SELECT CAST(unnest(range(201901, 201913)) AS INTEGER)
),
expected AS (
    SELECT *, unnest((SELECT list(period) FROM months)) AS period FROM {{audit/audit_roster}}
)
SELECT period, employee, audit_role,
       count(*) FILTER (pool = 'fast_track') AS fast_track,
       count(*) FILTER (pool = 'refusal') AS refusal,
       count(*) FILTER (pool = 'second_approval') AS second_approval,
       count(*) FILTER (pool = 'approval') AS approval,
       count(*) FILTER (pool = 'medical_opinion') AS medical_opinion,
       count(DISTINCT [claim_type]) FILTER (pool IS NOT NULL) AS claim_types
FROM expected LEFT JOIN candidates USING (period, employee)
GROUP BY ALL
