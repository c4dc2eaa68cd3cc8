SELECT run_date,
       CAST(date_trunc('month', run_date) - INTERVAL 1 MONTH AS DATE) AS month_start,
       CAST(date_trunc('month', run_date) - INTERVAL 1 DAY AS DATE) AS month_end,
       CAST(strftime(month_start, '%Y%m') AS INTEGER) AS period,
       runs
FROM (SELECT CAST(event_at AS DATE) AS run_date, count(DISTINCT run_id) AS runs
      FROM run_events
      WHERE event_kind = 'start'
      GROUP BY 1)
