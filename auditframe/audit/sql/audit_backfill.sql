WITH due AS (
    SELECT period FROM {{audit/candidate_pools}}
    EXCEPT SELECT period FROM audit_history
    EXCEPT SELECT period FROM summary_history
)
SELECT *, total_cases AS sample_rows
FROM {{audit/monthly_summaries}}
WHERE period IN (FROM due) AND NOT EXISTS (FROM {{audit/stored_counts}} WHERE stored_rows > 5)
