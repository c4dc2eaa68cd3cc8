SELECT period, employee, stored_rows AS cases FROM {{audit/stored_counts}}
