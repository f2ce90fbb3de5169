WITH newest AS (FROM status_feed
    QUALIFY row_number() OVER (PARTITION BY workflow_id ORDER BY updated_at DESC, change_id DESC) = 1)
SELECT workflow_id, CASE WHEN w.status IS NULL THEN 'inserted' WHEN n.updated_at > w.updated_at THEN 'updated'
    ELSE 'kept' END AS merge_action,
       if(merge_action = 'kept', w.status, n.status) AS status,
       coalesce(w.workflow_name, n.workflow_name) AS workflow_name,
       if(merge_action = 'kept', w.executor_id, n.executor_id) AS executor_id,
       if(merge_action = 'kept', w.recovery_attempts, n.recovery_attempts) AS recovery_attempts,
       coalesce(w.created_at, n.created_at) AS created_at, greatest(w.updated_at, n.updated_at) AS updated_at
FROM workflow_status w FULL JOIN newest n USING (workflow_id)
