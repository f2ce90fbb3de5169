WITH grouped AS (
    SELECT queue_name, coalesce(priority, 0) AS priority, count(*) AS waits, avg(wait) AS mean_ms,
           list(wait ORDER BY wait) AS sorted
    FROM (SELECT *, started_at_epoch_ms - epoch_us(created_at) // 1000 AS wait FROM workflow_status)
    WHERE queue_name IS NOT NULL AND wait >= 0 GROUP BY 1, 2
)
SELECT * EXCLUDE (sorted), sorted[(50 * waits + 99) // 100] AS p50_ms, sorted[(95 * waits + 99) // 100] AS p95_ms,
       sorted[(99 * waits + 99) // 100] AS p99_ms, sorted[-1] AS max_ms
FROM grouped
