SELECT CAST(strftime(loaded_at, '%Y%m') AS INTEGER) AS period, category, aspect, employee,
       CAST(sum(volume) AS BIGINT) AS total_volume
FROM {{workload/folded_readings}}
WHERE has_column AND volume IS NOT NULL
GROUP BY ALL
