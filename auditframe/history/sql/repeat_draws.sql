WITH draws AS (
    SELECT upper(rtrim(claim_no, ' ')) AS claim_no, upper(rtrim(employee, ' ')) AS employee, period
    FROM audit_history
    WHERE claim_no IS NOT NULL
)
SELECT claim_no, count(*) AS draws, count(DISTINCT employee) AS employees,
       count(DISTINCT period) AS periods, max(in_audit) AS most_in_one_audit
FROM (SELECT *, count(*) OVER (PARTITION BY claim_no, employee, period) AS in_audit FROM draws)
GROUP BY claim_no
HAVING count(*) > 1
