SELECT * EXCLUDE (medical_decision)
FROM {{audit/opinions_of_month}}
WHERE upper(rtrim(medical_decision, ' ')) <> 'FALSE'
