SELECT *, EXISTS (FROM staff WHERE upper(rtrim(staff.employee, ' ')) = found.employee) AS in_staff
FROM (SELECT upper(rtrim(spelling, ' ')) AS employee, count(*) AS mentions,
             count(DISTINCT spelling) AS spellings, min(spelling) AS first_spelling
      FROM {{controls/user_key_mentions}}
      GROUP BY 1) found
