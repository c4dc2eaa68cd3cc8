WITH RECURSIVE approvals AS {{analytics/second_approvals}},
partnerships (employee, partner) AS (
    SELECT * FROM (SELECT registrar, approver FROM approvals
                   INTERSECT
                   SELECT approver, registrar FROM approvals)
),
labels (employee, circle) USING KEY (employee) AS (
    SELECT DISTINCT employee, employee FROM partnerships
    UNION ALL
    SELECT p.partner, min(changed.circle)
    FROM labels changed
    JOIN partnerships p ON p.employee = changed.employee
    JOIN recurring.labels known ON known.employee = p.partner
    WHERE changed.circle < known.circle
    GROUP BY p.partner
)
SELECT employee, circle, count(*) OVER (PARTITION BY circle) AS circle_size, partners
FROM labels
JOIN (SELECT employee, count(*) AS partners FROM partnerships GROUP BY employee) USING (employee)
