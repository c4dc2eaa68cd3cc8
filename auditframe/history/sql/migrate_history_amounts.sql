SELECT id, amount_text, amount AS requested_amount,
       CASE WHEN coalesce(trimmed, '') = '' THEN 'missing'
            WHEN amount IS NULL THEN 'invalid'
            ELSE 'converted' END AS verdict
FROM (
    SELECT id, requested_amount AS amount_text, trim(requested_amount, ' ') AS trimmed,
           CASE WHEN regexp_full_match(trimmed, '-?[0-9]{1,16}([.,][0-9]{1,2})?')
                THEN CAST(replace(trimmed, ',', '.') AS DECIMAL(18, 2)) END AS amount
    FROM audit_history
)
