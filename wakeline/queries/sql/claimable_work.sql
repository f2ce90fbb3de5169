WITH offers AS (
    SELECT w.workflow_id, w.queue_name, w.app_version, e.executor_id, q.queue_name IS NOT NULL AS registered,
           registered AND (coalesce(len(listen_queues), 0) = 0 OR list_contains(listen_queues, w.queue_name)) AS listens
    FROM (FROM workflow_status WHERE status = 'ENQUEUED') w
    LEFT JOIN work_queues q ON q.queue_name = w.queue_name
    LEFT JOIN executors e ON w.app_version IS NULL OR e.app_version = w.app_version
)
SELECT workflow_id, queue_name, app_version, count(executor_id) FILTER (listens) AS claimers,
       min(executor_id) FILTER (listens) AS first_claimer,
       CASE WHEN NOT registered THEN 'unknown_queue' WHEN count(executor_id) = 0 THEN 'no_version_match'
            WHEN claimers = 0 THEN 'no_listener' ELSE 'claimable' END AS verdict
FROM offers GROUP BY workflow_id, queue_name, app_version, registered
