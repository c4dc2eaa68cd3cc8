SELECT *, length(employee) BETWEEN 1 AND 128 AS has_column
FROM (SELECT * REPLACE (upper(rtrim(employee, ' ')) AS employee,
                        upper(rtrim(aspect, ' ')) AS aspect,
                        upper(rtrim(category, ' ')) AS category)
      FROM {{workload/readings}})
