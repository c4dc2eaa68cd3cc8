SELECT run_id, job_name, start_time
FROM {{joblog/run_history}}
WHERE outcome = 'unfinished' AND start_time < make_timestamp(epoch_us(now())) - INTERVAL 24 HOUR
