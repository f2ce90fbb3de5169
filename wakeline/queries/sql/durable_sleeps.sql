WITH @{decoded}
SELECT workflow_id, function_id, integer_output AS wake_at_ms, wake_at_ms - s.started_at_epoch_ms AS sleep_ms,
       CASE WHEN wake_at_ms IS NULL THEN 'unreadable'
            WHEN status IS DISTINCT FROM 'PENDING' OR function_id < max(function_id) OVER (PARTITION BY workflow_id)
                THEN 'over'
            WHEN wake_at_ms > @{snapshot_ms} THEN 'asleep' ELSE 'overdue' END AS sleep_state
FROM steps s LEFT JOIN workflow_status USING (workflow_id) QUALIFY function_name = 'SYS.sleep'
