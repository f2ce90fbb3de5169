WITH @{decoded},
last_steps AS (FROM steps QUALIFY function_id = max(function_id) OVER (PARTITION BY workflow_id)),
pending AS (
    SELECT w.workflow_id,
           greatest(
               epoch_us(updated_at) // 1000,
               (SELECT max(completed_at_epoch_ms) FROM operation_outputs s WHERE s.workflow_id = w.workflow_id),
               (SELECT epoch_us(max(ts)) // 1000 FROM event_log e WHERE e.workflow_id = w.workflow_id)
           ) AS last_activity_ms,
           function_name AS last_step, integer_output,
           (SELECT count(*) FROM workflow_status c WHERE c.parent_workflow_id = w.workflow_id AND c.status IN @{live})
               AS live_children
    FROM workflow_status w LEFT JOIN last_steps USING (workflow_id) WHERE status = 'PENDING'
)
SELECT * EXCLUDE (integer_output),
       CASE WHEN last_step = 'SYS.sleep' AND integer_output > @{snapshot_ms} THEN 'sleeping'
            WHEN live_children > 0 THEN 'waiting_for_child' ELSE 'stuck' END AS reason
FROM pending WHERE @{snapshot_ms} - last_activity_ms > 3600000
