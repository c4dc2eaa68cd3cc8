WITH drawn AS {{audit/audit_summary}},
usage AS (
    SELECT sum(stored_rows) AS stored, sum(new_rows) AS offered
    FROM (SELECT period, employee, stored_rows, 0 AS new_rows FROM {{audit/stored_counts}}
          UNION ALL
          SELECT period, employee, 0, total_cases FROM drawn)
    GROUP BY period, employee
),
-- The second attempt meets the first one's rows only if those were committed.
attempts AS (
    SELECT 1 AS attempt, 1 AS draws
    UNION ALL
    SELECT 2, if(EXISTS (FROM usage WHERE stored + offered > 5), 1, 2)
),
verdicts AS (
    SELECT attempt,
           (SELECT coalesce(sum(offered), 0) FROM usage) AS new_rows,
           (SELECT coalesce(max(stored + draws * offered), 0) FROM usage) AS largest_count,
           (SELECT count(*) FROM usage WHERE stored + draws * offered > 5) AS groups_over_cap,
           draws
    FROM attempts
)
SELECT attempt, if(groups_over_cap > 0, 'rejected', 'committed') AS outcome,
       CAST(new_rows AS BIGINT) AS new_rows, CAST(largest_count AS BIGINT) AS largest_count,
       groups_over_cap,
       CAST((SELECT count(*) FROM audit_history) + commits * new_rows AS BIGINT) AS sample_rows,
       (SELECT count(*) FROM summary_history) + commits * (SELECT count(*) FROM drawn)
           AS summary_rows
FROM (SELECT *, draws - if(groups_over_cap > 0, 1, 0) AS commits FROM verdicts)
