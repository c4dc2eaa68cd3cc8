SELECT DISTINCT employee,
       if(length(employee) <= 128, '[' || replace(employee, ']', ']]') || ']', NULL) AS quoted
FROM {{workload/readings}}
WHERE employee IS NOT NULL
