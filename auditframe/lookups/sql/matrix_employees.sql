SELECT DISTINCT employee FROM {{workload/folded_readings}} WHERE has_column
