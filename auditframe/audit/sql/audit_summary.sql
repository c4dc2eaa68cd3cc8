SELECT * FROM {{audit/monthly_summaries}} WHERE period = 201909
