SELECT employee,
       max(volume) FILTER (feed = 'open') AS open,
       max(volume) FILTER (feed = 'pending') AS pending,
       max(volume) FILTER (feed = 'waiting') AS waiting
FROM {{workload/folded_readings}}
GROUP BY employee
