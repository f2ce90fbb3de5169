WITH @{decoded}
SELECT workflow_id, function_id, row_number() OVER (PARTITION BY workflow_id ORDER BY function_id) AS step_position,
       function_name, output, message AS error, child_workflow_id,
       make_timestamptz(started_at_epoch_ms * 1000) AS started_at,
       make_timestamptz(completed_at_epoch_ms * 1000) AS completed_at,
       started_at_epoch_ms, completed_at_epoch_ms, serialization
FROM steps WHERE workflow_id IN (SELECT workflow_id FROM api_calls WHERE command = 'list_steps')
