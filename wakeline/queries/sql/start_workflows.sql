WITH @{screened_requests}
SELECT request_id, outcome, o.workflow_id,
       CASE WHEN outcome = 'fresh' THEN coalesce(o.workflow_id, derived_id) END AS run_id,
       CASE WHEN outcome = 'fresh' THEN if(o.queue_name IS NULL, 'PENDING', 'ENQUEUED') END AS status,
       CASE WHEN outcome = 'fresh' THEN resolved_version END AS app_version,
       CASE WHEN outcome = 'replay' THEN w.output END AS recorded_output
FROM outcomes o LEFT JOIN workflow_status w ON w.workflow_id = o.workflow_id WHERE route = 'start'
