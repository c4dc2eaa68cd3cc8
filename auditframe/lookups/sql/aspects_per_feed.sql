SELECT feed, string_agg(DISTINCT aspect, ',' ORDER BY aspect) AS aspects
FROM {{workload/folded_readings}}
GROUP BY feed
