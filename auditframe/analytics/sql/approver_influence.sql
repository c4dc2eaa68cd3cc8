WITH RECURSIVE approvals AS {{analytics/second_approvals}},
shares AS (
    SELECT registrar, approver, approved / sum(approved) OVER (PARTITION BY registrar) AS share
    FROM approvals
),
people AS (
    SELECT employee, count(*) OVER () AS n,
           employee NOT IN (SELECT registrar FROM approvals) AS dead_end
    FROM (SELECT DISTINCT unnest([registrar, approver]) AS employee FROM approvals)
),
scores (step, employee, n, dead_end, score) AS (
    SELECT 0, employee, n, dead_end, 1 / n FROM people
    UNION ALL
    SELECT step + 1, employee, n, dead_end,
           0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(dead_end, score, 0)) OVER () / n)
    FROM scores
    LEFT JOIN (SELECT approver, sum(score * share) AS received
               FROM scores JOIN shares ON registrar = employee
               GROUP BY approver) ON approver = employee
    WHERE step < 20
)
SELECT employee,
       (SELECT CAST(coalesce(sum(approved), 0) AS BIGINT) FROM approvals WHERE approver = employee)
           AS approvals,
       score AS influence
FROM scores
WHERE step = 20
