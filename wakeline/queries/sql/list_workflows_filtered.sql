SELECT 'by_ids' AS listing, workflow_id, status, created_at, input, NULL::VARCHAR AS output
FROM workflow_status WHERE workflow_id IN ('reindex-all-2025-03', 'no-such-id')
UNION ALL
SELECT 'by_prefix', workflow_id, status, created_at, input, output
FROM workflow_status WHERE starts_with(workflow_id, 'inv_')
UNION ALL
SELECT 'by_queue', workflow_id, status, created_at, NULL, NULL
FROM workflow_status
WHERE queue_name = 'billing' AND created_at BETWEEN '2025-03-08 00:00:00+00' AND '2025-03-22 00:00:00+00'
UNION ALL
SELECT 'by_executor', workflow_id, status, created_at, NULL, output
FROM workflow_status
WHERE workflow_name = 'send-notice' AND executor_id IN ('worker-4-1-0-a', 'worker-4-9-0-a', 'worker-4-10-0-a')
