WITH readings AS {{workload/folded_readings}},
header AS (
    SELECT coalesce(list(DISTINCT employee ORDER BY employee), []) FROM readings WHERE has_column
),
matrix AS (
    SELECT aspect, (FROM header) AS employees,
           map_from_entries(list((employee, volume)) FILTER (has_column)) AS cells
    FROM (SELECT aspect, category, employee, has_column, max(volume) AS volume
          FROM readings GROUP BY ALL)
    GROUP BY aspect, category
)
SELECT aspect, employees, [cells[name] FOR name IN employees] AS volumes FROM matrix
