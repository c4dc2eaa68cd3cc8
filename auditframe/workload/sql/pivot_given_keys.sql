SELECT employee, category,
       max(volume) FILTER (aspect = 'NEW') AS max_new,
       max(volume) FILTER (aspect = 'CLOSED') AS max_closed,
       max(volume) FILTER (aspect = 'OVERDUE') AS max_overdue,
       max(volume) FILTER (aspect = 'PAID') AS max_paid,
       max(volume) FILTER (aspect = 'ESCALATED') AS max_escalated
FROM {{workload/folded_readings}}
GROUP BY employee, category
