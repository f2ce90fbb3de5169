SELECT workflow_id, queue_name, started_at_epoch_ms,
       count(*) OVER (
           PARTITION BY queue_name ORDER BY started_at_epoch_ms RANGE BETWEEN rate_period_ms - 1 PRECEDING
               AND CURRENT ROW
       ) AS starts_in_period,
       rate_limit
FROM workflow_status JOIN work_queues USING (queue_name)
WHERE started_at_epoch_ms IS NOT NULL AND rate_period_ms > 0 QUALIFY starts_in_period > rate_limit
