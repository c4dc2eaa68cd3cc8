SELECT employee,
       CASE WHEN employee IN (SELECT upper(rtrim(s.employee, ' ')) FROM staff s) THEN 'not_listed'
            WHEN employee IN (SELECT upper(rtrim(r.employee, ' ')) FROM roster_keys r)
                THEN 'not_in_staff'
            ELSE 'unknown' END AS reason,
       count(*) AS candidates, min(period) AS first_period, max(period) AS last_period
FROM {{audit/candidate_pools}} ANTI JOIN {{audit/audit_roster}} USING (employee)
GROUP BY employee
