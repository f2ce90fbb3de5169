SELECT workflow_id, queue_name, CASE WHEN partitioning_enabled THEN queue_partition_key END AS lane_key,
       CASE WHEN priority_enabled THEN coalesce(priority, 0) ELSE 0 END AS effective_priority,
       row_number() OVER (PARTITION BY queue_name, lane_key ORDER BY effective_priority, created_at, workflow_id)
           AS claim_rank
FROM workflow_status JOIN work_queues USING (queue_name) WHERE status = 'ENQUEUED'
QUALIFY concurrency IS NULL OR claim_rank <= concurrency
