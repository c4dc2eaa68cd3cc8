WITH runs AS (
    SELECT run_id, min(job_name) AS job_name,
           min(event_at) FILTER (event_kind = 'start') AS start_time,
           max(event_at) FILTER (event_kind = 'middle') AS middle_time,
           max(event_at) FILTER (event_kind IN ('committed', 'rejected')) AS end_time,
           max(event_at) FILTER (event_kind = 'error') AS error_time,
           CASE WHEN bool_or(event_kind = 'error') THEN 'error'
                WHEN bool_or(event_kind = 'rejected') THEN 'rejected'
                WHEN bool_or(event_kind = 'committed') THEN 'committed'
                ELSE 'unfinished' END AS outcome
    FROM run_events
    GROUP BY run_id
),
latest_errors AS (
    SELECT DISTINCT ON (run_id) * EXCLUDE (job_name, event_kind, event_at)
    FROM run_events
    WHERE event_kind = 'error'
    ORDER BY event_at DESC, error_number DESC NULLS LAST, error_severity DESC NULLS LAST,
             error_state DESC NULLS LAST, error_procedure DESC NULLS LAST,
             error_line DESC NULLS LAST, error_message DESC NULLS LAST
)
SELECT * FROM runs LEFT JOIN latest_errors USING (run_id)
