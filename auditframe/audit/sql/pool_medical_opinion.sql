SELECT * EXCLUDE (medical_decision) FROM {{audit/opinions_of_month}}
