WITH period AS (SELECT epoch(DATE '2025-03-22')::BIGINT AS since, epoch(DATE '2025-03-29')::BIGINT AS until),
@{ticks},
hours AS (SELECT workflow_key, tick_second // 3600 AS h, count(*) AS expected FROM ticks WHERE tick >= registered_at
    GROUP BY ALL),
runs AS (
    SELECT class_name || '/' || workflow_name AS workflow_key, epoch_us(created_at) // 3600000000 AS h, workflow_id,
           bool_or(received_at <= updated_at + INTERVAL 10 MINUTE) AS on_time
    FROM status_feed WHERE status = 'SUCCESS' GROUP BY ALL
)
SELECT workflow_key, to_timestamp(h * 3600) AS window_start, expected, count(*) FILTER (on_time) AS on_time_runs,
       count(*) FILTER (NOT on_time) AS late_runs, on_time_runs < expected AS alert
FROM hours LEFT JOIN runs USING (workflow_key, h) GROUP BY workflow_key, h, expected
