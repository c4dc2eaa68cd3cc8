WITH stored AS (
    SELECT 'audit_history' AS stored_table, count(*) AS row_count, 19 AS column_count,
           min(id) AS min_id, max(id) AS max_id
    FROM audit_history
    UNION ALL
    SELECT 'summary_history', count(*), 10, min(id), max(id) FROM summary_history
)
SELECT stored_table, 'before' AS phase, row_count, column_count, min_id, max_id FROM stored
UNION ALL
SELECT stored_table, 'reset', 0, column_count, NULL, NULL FROM stored
UNION ALL
SELECT stored_table, 'reloaded', row_count, column_count,
       if(row_count > 0, 1, NULL), nullif(row_count, 0)
FROM stored
