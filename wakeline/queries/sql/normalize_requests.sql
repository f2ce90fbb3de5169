WITH @{cleaned_requests}
SELECT request_id, class_name, workflow_name, workflow_id, queue_name, deduplication_id, app_version,
       queue_partition_key, timeout_ms, priority, delay_ms, deadline
FROM cleaned
