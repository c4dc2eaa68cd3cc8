SELECT *
FROM {{lookups/cases_per_audit}}
ORDER BY cases DESC, period NULLS FIRST, employee NULLS FIRST
LIMIT 1
