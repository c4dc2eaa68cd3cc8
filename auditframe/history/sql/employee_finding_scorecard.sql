WITH rated AS (
    SELECT upper(rtrim(employee, ' ')) AS employee, bad, avg(bad::INTEGER) OVER (
        PARTITION BY upper(rtrim(category, ' ')), upper(rtrim(claim_type, ' '))
    ) AS usual_rate
    FROM audit_history LEFT JOIN {{history/verdicts}} USING (id)
)
SELECT employee, count(*) AS sampled, count(bad) AS reviewed, count(*) FILTER (bad) AS mishandled,
       coalesce(sum(usual_rate) FILTER (bad IS NOT NULL), 0) AS expected_mishandled,
       (mishandled + 1) / (expected_mishandled + 1) AS relative_rate
FROM rated
GROUP BY employee
