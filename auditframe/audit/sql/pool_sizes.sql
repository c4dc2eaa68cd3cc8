SELECT * EXCLUDE (period) FROM {{audit/monthly_pool_sizes}} WHERE period = 201909
