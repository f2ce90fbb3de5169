WITH runs AS (
    SELECT *, started_at_epoch_ms AS began,
           if(status = 'PENDING', @{snapshot_ms}, epoch_us(updated_at) // 1000) AS ended
    FROM workflow_status JOIN work_queues USING (queue_name)
    WHERE (status = 'PENDING' OR status IN @{terminal}) AND ended > began
),
scoped AS (
    SELECT 'queue' AS cap_scope, queue_name, NULL::VARCHAR AS executor_id, concurrency AS cap, began, ended FROM runs
    UNION ALL
    SELECT 'executor', queue_name, executor_id, worker_concurrency, began, ended FROM runs WHERE executor_id IS NOT NULL
),
levels AS (
    SELECT *, sum(change) OVER w AS level, lead(moment) OVER w - moment AS lasts
    FROM (SELECT * EXCLUDE (began, ended), unnest([began, ended]) AS moment, unnest([1, -1]) AS change FROM scoped)
    WINDOW w AS (PARTITION BY cap_scope, queue_name, executor_id ORDER BY moment)
)
SELECT cap_scope, queue_name, executor_id, max(level)::BIGINT AS peak,
       first(moment ORDER BY level DESC, moment) AS peak_at_ms,
       cap, coalesce(sum(lasts) FILTER (level > cap), 0)::BIGINT AS over_cap_ms
FROM levels GROUP BY cap_scope, queue_name, executor_id, cap
