SELECT string_agg('[' || replace(employee, ']', ']]') || ']', ',' ORDER BY employee) AS column_list,
       count(*) AS column_count
FROM (SELECT DISTINCT employee FROM {{workload/folded_readings}} WHERE has_column)
