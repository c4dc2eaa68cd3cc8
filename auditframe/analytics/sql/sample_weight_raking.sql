WITH RECURSIVE stored AS {{history/stored_cases}},
population AS (
    SELECT * FROM {{audit/candidate_pools}} SEMI JOIN stored USING (period, employee)
),
weights (step, id, period, employee, claim_type, type_total, employee_total, weight) AS (
    SELECT 0, id, s.period, s.employee, s.claim_type, coalesce(t.total, 0), e.total, 1::DOUBLE
    FROM stored s
    JOIN (SELECT period, employee, count(*) AS total FROM population GROUP BY ALL) e
      ON e.period = s.period AND e.employee = s.employee
    LEFT JOIN (SELECT period, claim_type, count(*) AS total FROM population GROUP BY ALL) t
      ON t.period = s.period AND t.claim_type IS NOT DISTINCT FROM s.claim_type
    UNION ALL
    SELECT step + 1, id, period, employee, claim_type, type_total, employee_total,
           weight * coalesce(
               if(step % 2 = 0,
                  type_total / nullif(sum(weight) OVER (PARTITION BY period, claim_type), 0),
                  employee_total / nullif(sum(weight) OVER (PARTITION BY period, employee), 0)), 1)
    FROM weights
    WHERE step < 20
)
SELECT id, period, employee, claim_type, weight FROM weights WHERE step = 20
