WITH stored AS (
    SELECT period, upper(rtrim(employee, ' ')) AS employee, count(*) AS cases,
           count(*) FILTER (upper(rtrim(category, ' ')) = 'AKCEPTACJA PAYMENT REQUESTA')
               AS approvals
    FROM audit_history
    GROUP BY 1, 2
),
reported AS (
    SELECT period, upper(rtrim(employee, ' ')) AS employee, count(*) AS summaries,
           sum(list_sum([fast_track, refusal, second_approval, approval, medical_opinion, top_up]))
               AS cases,
           sum(approval) AS approvals
    FROM summary_history
    GROUP BY 1, 2
)
SELECT coalesce(s.period, r.period) AS period, coalesce(s.employee, r.employee) AS employee,
       coalesce(s.cases, 0) AS stored_cases,
       CAST(coalesce(r.cases, 0) AS BIGINT) AS reported_cases,
       coalesce(s.approvals, 0) AS stored_approvals,
       CAST(coalesce(r.approvals, 0) AS BIGINT) AS reported_approvals,
       coalesce(r.summaries, 0) AS summary_rows
FROM stored s FULL JOIN reported r ON s.period = r.period AND s.employee = r.employee
WHERE stored_cases <> reported_cases OR stored_approvals <> reported_approvals
