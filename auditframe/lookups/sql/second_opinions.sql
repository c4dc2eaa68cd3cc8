SELECT opinion_id, component_id, opinion_user_code, registration_user_code
FROM medical_decisions JOIN components USING (component_id)
WHERE upper(rtrim(opinion_user_code, ' ')) <> upper(rtrim(registration_user_code, ' '))
