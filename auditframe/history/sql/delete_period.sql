SELECT *
FROM (SELECT 'audit_history' AS stored_table, id, period, employee, loaded_at FROM audit_history
      UNION ALL
      SELECT 'summary_history', id, period, employee, loaded_at FROM summary_history)
WHERE period IS DISTINCT FROM 201908
