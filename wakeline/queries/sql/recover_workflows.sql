WITH @{registry},
recorded AS (SELECT workflow_id, list(function_id) AS ordinals FROM operation_outputs GROUP BY ALL),
judged AS (
    SELECT workflow_id, coalesce(recovery_attempts, 0)::BIGINT + 1 AS attempts,
           CASE WHEN r.workflow_key IS NOT NULL THEN coalesce(r.max_recovery_attempts, 100) END AS attempt_cap,
           CASE WHEN r.workflow_key IS NULL THEN 'orphaned'
                WHEN w.app_version IS NOT NULL AND NOT EXISTS (FROM executors e WHERE e.app_version = w.app_version)
                    THEN 'no_executor'
                WHEN attempts > attempt_cap THEN 'exceeded' ELSE 'resume' END AS verdict,
           coalesce(ordinals, []) AS taken, [i FOR i IN range(len(taken) + 1) IF NOT list_contains(taken, i)] AS free
    FROM workflow_status w
    LEFT JOIN registry r ON r.workflow_key = w.class_name || '/' || w.workflow_name
    LEFT JOIN recorded USING (workflow_id)
    WHERE status = 'PENDING'
)
SELECT workflow_id, verdict, attempts, attempt_cap,
       if(verdict = 'exceeded', 'MAX_RECOVERY_ATTEMPTS_EXCEEDED', 'PENDING') AS new_status,
       free[1] AS resume_at, len([i FOR i IN taken IF i > free[1]]) AS steps_beyond
FROM judged
