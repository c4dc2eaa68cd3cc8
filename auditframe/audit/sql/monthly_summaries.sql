WITH drawn AS (
    SELECT period, employee, audit_role = 'regular' AS regular,
           least(fast_track, 2) AS n1,
           least(refusal, if(regular, 2, 1)) AS n2,
           least(second_approval, if(regular, 1, 0)) AS n3,
           least(approval, if(regular, 5 - n1 - n2 - n3, 0)) AS n4,
           least(medical_opinion, if(regular, 0, 2)) AS n5,
           least(5, fast_track + refusal + second_approval + approval
                    + if(regular, 0, medical_opinion)) AS total_cases
    FROM {{audit/monthly_pool_sizes}}
)
SELECT period, employee, n1 AS fast_track, n2 AS refusal, n3 AS second_approval, n4 AS approval,
       n5 AS medical_opinion, total_cases - n1 - n2 - n3 - n4 - n5 AS top_up, total_cases
FROM drawn
