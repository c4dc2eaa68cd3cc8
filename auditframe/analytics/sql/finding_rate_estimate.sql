WITH cases AS (
    SELECT period, weight, bad,
           nullif(sum(weight) FILTER (bad IS NOT NULL) OVER (PARTITION BY period), 0) AS base,
           sum(if(bad, weight, 0)) OVER (PARTITION BY period) / base AS rate
    FROM {{analytics/sample_weight_raking}} LEFT JOIN {{history/verdicts}} USING (id)
)
SELECT period, count(*) AS sampled, count(bad) AS reviewed, count(*) FILTER (bad) AS mishandled,
       sum(weight) AS population, any_value(rate) AS finding_rate,
       1.96 * sqrt(sum((weight * (bad::INTEGER - rate)) ** 2) * reviewed / nullif(reviewed - 1, 0))
           / any_value(base) AS rate_margin,
       population * finding_rate AS estimated_mishandled,
       population * rate_margin AS mishandled_margin
FROM cases
GROUP BY period
