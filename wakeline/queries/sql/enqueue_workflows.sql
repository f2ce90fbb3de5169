WITH @{screened_requests}
SELECT o.request_id, o.outcome, o.workflow_id, coalesce(f.workflow_id, f.derived_id) AS run_id, f.class_name,
       f.workflow_name, f.queue_name, f.resolved_version AS app_version,
       CASE WHEN o.outcome = 'fresh' THEN coalesce(f.priority, 0) END AS priority
FROM outcomes o LEFT JOIN outcomes f ON f.request_id = o.request_id AND f.outcome = 'fresh' WHERE o.route = 'enqueue'
