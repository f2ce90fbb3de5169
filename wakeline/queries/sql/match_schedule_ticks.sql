WITH period AS (SELECT epoch(DATE '2025-03-01')::BIGINT AS since, epoch(DATE '2025-03-29')::BIGINT AS until),
@{ticks},
slots AS (
    SELECT workflow_key, tick,
           lead(tick, 1, '2025-03-29 00:00:00+00') OVER (PARTITION BY workflow_key ORDER BY tick) AS next_tick
    FROM ticks WHERE tick >= registered_at
)
SELECT workflow_key, tick, count(w.workflow_id) AS runs,
       first(w.workflow_id ORDER BY created_at, w.workflow_id) AS workflow_id,
       (epoch_us(min(created_at)) - epoch_us(tick)) // 1000 AS lag_ms,
       CASE WHEN runs = 0 THEN 'missed' WHEN lag_ms > 12000 THEN 'late' ELSE 'on_time' END AS verdict
FROM slots LEFT JOIN workflow_status w
    ON class_name || '/' || workflow_name = workflow_key AND created_at >= tick AND created_at < next_tick
GROUP BY workflow_key, tick
