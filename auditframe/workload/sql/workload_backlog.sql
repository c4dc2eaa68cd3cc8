WITH cases AS (
    SELECT upper(rtrim(component_registered_by, ' ')) AS employee, reported_date AS opens,
           CASE WHEN decision_date IS NOT NULL THEN greatest(decision_date, reported_date) END AS closes
    FROM (SELECT DISTINCT * FROM dashboard)
    JOIN components USING (component_id)
    JOIN customer_contracts USING (customer_contract_id)
    JOIN claims USING (claim_id)
    WHERE reported_date IS NOT NULL
), months AS (
    SELECT last_day(opens) AS month_end FROM cases
    UNION SELECT last_day(closes) FROM cases WHERE closes IS NOT NULL
), balances AS (
    SELECT CAST(strftime(month_end, '%Y%m') AS INTEGER) AS period, employee,
           count(*) FILTER (last_day(opens) = month_end) AS opened,
           count(*) FILTER (last_day(closes) = month_end) AS closed,
           count(age) AS backlog, count(*) FILTER (age > 30) AS over_30_days, median(age) AS median_age
    FROM (
        SELECT *, CASE WHEN opens <= month_end AND coalesce(closes > month_end, true)
                       THEN month_end - opens END AS age
        FROM cases, months
    )
    GROUP BY 1, 2
)
SELECT period, employee, backlog - opened + closed AS brought_forward, * EXCLUDE (period, employee)
FROM balances
