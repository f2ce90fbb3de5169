WITH runs AS (
    SELECT *, epoch_us(updated_at) // 1000 - started_at_epoch_ms AS run_ms
    FROM workflow_status JOIN app_versions ON version_id = app_version WHERE status IN ('SUCCESS', 'ERROR')
),
releases AS (
    SELECT class_name, workflow_name, app_version, version_timestamp, count(*) AS runs,
           avg((status = 'ERROR')::INT) AS error_rate,
           list(run_ms ORDER BY run_ms) FILTER (status = 'SUCCESS' AND run_ms >= 0) AS times
    FROM runs GROUP BY ALL
)
SELECT class_name, workflow_name, app_version, runs, error_rate, times[(len(times) + 1) // 2] AS median_ms,
       lag(app_version) OVER w AS previous_version, lag(error_rate) OVER w AS error_rate_before,
       lag(median_ms) OVER w AS median_ms_before
FROM releases WINDOW w AS (PARTITION BY class_name, workflow_name ORDER BY version_timestamp NULLS FIRST, app_version)
