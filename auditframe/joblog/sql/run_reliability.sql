WITH runs AS (
    SELECT *, if(outcome = 'committed', (epoch_us(end_time) - epoch_us(start_time)) / 1e6, NULL)
                  AS elapsed
    FROM {{joblog/run_history}}
)
SELECT job_name, CAST(strftime(start_time, '%Y%m') AS INTEGER) AS period, count(*) AS runs,
       count(*) FILTER (outcome = 'committed') AS committed_runs,
       count(*) FILTER (outcome = 'rejected') AS rejected_runs,
       count(*) FILTER (outcome = 'error') AS failed_runs,
       count(*) FILTER (outcome = 'unfinished') AS unfinished_runs,
       avg(elapsed) AS mean_seconds, max(elapsed) AS max_seconds
FROM runs
GROUP BY 1, 2
