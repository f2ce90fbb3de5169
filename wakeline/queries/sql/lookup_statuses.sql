WITH @{decoded}
SELECT c.seq, c.workflow_id, w.workflow_id IS NOT NULL AS found, status, workflow_name, updated_at, output,
       message AS error_message, status IN @{terminal} AS finished
FROM (SELECT DISTINCT * FROM api_calls WHERE command = 'get_status') c
LEFT JOIN workflows w ON w.workflow_id = c.workflow_id
