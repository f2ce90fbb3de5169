WITH started AS (
    SELECT workflow_id, queue_name, CASE WHEN partitioning_enabled THEN queue_partition_key END AS lane,
           coalesce(priority, 0) AS priority, epoch_us(created_at) // 1000 AS created, started_at_epoch_ms AS began
    FROM workflow_status JOIN work_queues USING (queue_name) WHERE priority_enabled AND began IS NOT NULL
)
SELECT a.workflow_id, a.queue_name, a.priority, count(*) AS overtaken
FROM started a JOIN started b ON b.queue_name = a.queue_name AND b.lane IS NOT DISTINCT FROM a.lane
WHERE b.priority < a.priority AND b.created < a.began AND b.began > a.began GROUP BY ALL
