WITH advised AS (
    SELECT component_id, CAST(strftime(decision_date, '%Y%m') AS INTEGER) AS period,
           upper(rtrim(component_status, ' ')) AS status, upper(rtrim(decided_by, ' ')) AS decided_by,
           opinion_id, upper(rtrim(opinion_user_code, ' ')) AS opinion_user_code, medical_opinion_date,
           upper(rtrim(medical_decision, ' ')) AS advice,
           medical_opinion_date <= decision_date AS in_time,
           (advice = 'TRUE') = (status = 'PAIDOUT') AS agrees
    FROM (SELECT DISTINCT * FROM dashboard) JOIN medical_decisions USING (component_id)
    WHERE status IN ('PAIDOUT', 'REFUSED') AND advice IN ('TRUE', 'FALSE') AND in_time IS NOT NULL
)
SELECT component_id, period, status AS component_status, decided_by, opinion_id, opinion_user_code,
       count(*) FILTER (agrees AND in_time) OVER (PARTITION BY component_id) AS earlier_support,
       count(*) FILTER (agrees AND NOT in_time) OVER (PARTITION BY component_id) AS later_support
FROM advised
QUALIFY in_time AND NOT agrees AND 1 = row_number() OVER (
    PARTITION BY component_id ORDER BY in_time DESC, medical_opinion_date DESC, opinion_id DESC
)
