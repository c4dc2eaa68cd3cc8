SELECT id, period, employee, stage, cases,
       'Dla pracownika ' || employee || ' ' || cases || ' ' || label AS message
FROM (
    SELECT id, period, employee,
           unnest(['fast_track', 'refusal', 'second_approval', 'approval', 'medical_opinion',
                   'top_up']) AS stage,
           unnest([fast_track, refusal, second_approval, approval, medical_opinion, top_up])
               AS cases,
           unnest(['fast trackow', 'odmow', 'akceptacji na druga reke', 'akceptacji',
                   'opinii medycznych', 'losowych uzupełnień']) AS label
    FROM summary_history
)
