SELECT period, employee,
       count(*) FILTER (pool = 'fast_track') AS fast_track,
       count(*) FILTER (pool = 'refusal') AS refusal,
       count(*) FILTER (pool = 'second_approval') AS second_approval,
       count(*) FILTER (pool = 'approval') AS approval,
       count(*) FILTER (pool = 'medical_opinion') AS medical_opinion
FROM {{history/stored_cases}}
GROUP BY period, employee
