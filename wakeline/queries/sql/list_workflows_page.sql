WITH @{decoded}
SELECT workflow_id, (row_number() OVER (ORDER BY created_at DESC, workflow_id) - 2)::INT AS page_position,
       parent_workflow_id, status, workflow_name, class_name, executor_id, created_at, updated_at, app_version,
       recovery_attempts, queue_name, timeout_ms, deadline_epoch_ms, started_at_epoch_ms, priority, input, output,
       message AS error
FROM workflows
WHERE workflow_name = 'issue-invoice' AND starts_with(workflow_id, 'inv-')
    AND status IN ('PENDING', 'ENQUEUED', 'ERROR')
QUALIFY page_position BETWEEN 1 AND 50
