WITH audits AS (
    SELECT period, upper(rtrim(employee, ' ')) AS employee, max(loaded_at) AS audited_at
    FROM summary_history
    GROUP BY 1, 2
)
SELECT DISTINCT pool, candidate_id, period, employee, loaded_at, audited_at
FROM {{audit/candidate_rows}} JOIN audits USING (period, employee)
WHERE loaded_at > audited_at
