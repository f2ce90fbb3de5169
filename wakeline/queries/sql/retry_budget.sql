WITH attempted AS (
    SELECT workflow_id, function_id, function_name, error
    FROM (SELECT DISTINCT workflow_id, logged_at FROM log_lines
        WHERE message = 'Step start') JOIN operation_outputs USING (workflow_id)
    WHERE completed_at_epoch_ms >= started_at_epoch_ms AND completed_at_epoch_ms >= epoch_us(logged_at) // 1000
      AND child_workflow_id IS NULL AND NOT starts_with(function_name, 'SYS.')
    QUALIFY row_number() OVER (PARTITION BY workflow_id, logged_at ORDER BY completed_at_epoch_ms, function_id) = 1
),
entries AS (
    SELECT *, [o FOR o IN options IF o.opt = 'name'][-1] AS named,
           [o FOR o IN options IF o.opt = 'max-attempts'][-1] AS limited
    FROM deployed_step_specs
),
declared AS (
    SELECT workflow_key, app_version,
           CASE WHEN spec_kind IN ('string', 'built') THEN name
                WHEN spec_kind = 'map' AND named.kind = 'string' THEN named.literal END AS step_name,
           CASE WHEN spec_kind = 'string' OR spec_kind = 'map' AND limited.opt IS NULL THEN 1
                WHEN spec_kind = 'map' AND limited.kind = 'integer' AND regexp_full_match(limited.literal, '-?[0-9]+')
                THEN try_cast(limited.literal AS BIGINT) END AS attempt_limit
    FROM entries WHERE NOT regexp_full_match(step_name, @{blank})
)
SELECT workflow_id, function_id, function_name, attempts,
       if(count(attempt_limit) = count(*), max(attempt_limit), NULL) AS max_attempts,
       CASE WHEN count(step_name) = 0 THEN 'undeclared' WHEN max_attempts IS NULL THEN 'unknown_limit'
            WHEN attempts > max_attempts THEN 'over'
            WHEN attempts = max_attempts AND s.error IS NOT NULL THEN 'exhausted' ELSE 'within' END AS verdict
FROM (SELECT *, count(*) AS attempts FROM attempted GROUP BY ALL) s
LEFT JOIN workflow_status w USING (workflow_id)
LEFT JOIN declared d ON d.workflow_key = concat_ws('/', class_name, workflow_name) AND d.app_version = w.app_version
    AND step_name = function_name
GROUP BY workflow_id, function_id, function_name, attempts, s.error
