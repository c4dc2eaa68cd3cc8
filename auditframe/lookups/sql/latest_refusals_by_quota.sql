SELECT *,
       CAST(row_number() OVER (PARTITION BY employee ORDER BY decision_date DESC, component_id DESC)
            AS INTEGER) AS rank
FROM (SELECT DISTINCT * FROM {{lookups/roster_refusals}})
QUALIFY rank <= if(audit_role = 'regular', 2, 1)
