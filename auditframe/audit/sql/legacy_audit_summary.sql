WITH september AS (SELECT * FROM {{audit/candidate_rows}} WHERE period = 201909),
sizes AS (
    SELECT employee, audit_role = 'regular' AS regular, count(pool) AS all_pools,
           count(*) FILTER (pool = 'fast_track') AS s1,
           count(*) FILTER (pool = 'refusal') AS s2,
           count(*) FILTER (pool = 'second_approval') AS s3,
           count(*) FILTER (pool = 'approval') AS s4,
           count(*) FILTER (pool = 'medical_opinion') AS s5
    FROM {{audit/audit_roster}} LEFT JOIN september USING (employee)
    GROUP BY ALL
),
drawn AS (
    SELECT employee,
           least(s1, 2) AS n1,
           least(s2, if(regular, 2, 1)) AS n2,
           least(s3, if(regular, 1, 0)) AS n3,
           least(s4, if(regular, 5 - n1 - n2 - n3, 0)) AS n4,
           least(s5, if(regular, 0, 2)) AS n5,
           5 - n1 - n2 - n3 - n4 - n5 AS shortfall,
           if(regular, n4, least(shortfall, all_pools)) AS approval,
           CAST(regular AND shortfall > 0 AS BIGINT) AS top_up
    FROM sizes
)
SELECT 201909 AS period, employee, n1 AS fast_track, n2 AS refusal, n3 AS second_approval, approval,
       n5 AS medical_opinion, top_up, n1 + n2 + n3 + approval + n5 + top_up AS total_cases
FROM drawn
