WITH stages AS (
    SELECT employee,
           unnest([1, 2, 3, 4, 5, 6]) AS stage_no,
           unnest(['fast_track', 'refusal', 'second_approval', 'approval', 'medical_opinion',
                   'top_up']) AS stage,
           unnest(if(audit_role = 'regular', [2, 2, 1, NULL, 0, NULL], [2, 1, 0, 0, 2, NULL]))
               AS fixed_quota,
           unnest([s.fast_track, s.refusal, s.second_approval, s.approval, s.medical_opinion,
                   s.fast_track + s.refusal + s.second_approval + s.approval
                   + if(audit_role = 'regular', 0, s.medical_opinion)
                   - (d.total_cases - d.top_up)]) AS available,
           unnest([d.fast_track, d.refusal, d.second_approval, d.approval, d.medical_opinion,
                   d.top_up]) AS drawn
    FROM {{audit/pool_sizes}} s JOIN {{audit/audit_summary}} d USING (employee)
),
slots AS (
    SELECT *, CAST(5 + drawn - sum(drawn) OVER (PARTITION BY employee ORDER BY stage_no) AS BIGINT)
                  AS slots_before
    FROM stages
)
SELECT employee, stage_no, stage, slots_before, coalesce(fixed_quota, slots_before) AS quota,
       available, drawn
FROM slots
