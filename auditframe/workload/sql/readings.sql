SELECT employee, aspect, volume, category, feed, loaded_at
FROM workload_feeds WHERE feed NOT IN ('registered_components', 'payment_requests')
UNION ALL
SELECT person, aspect, component_volume, category, feed, loaded_at
FROM workload_feeds WHERE feed = 'registered_components'
UNION ALL
SELECT person, request_status, request_volume, category, feed, loaded_at
FROM workload_feeds WHERE feed = 'payment_requests'
