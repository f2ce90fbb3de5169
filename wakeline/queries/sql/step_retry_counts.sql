WITH attempts AS (
    SELECT workflow_id, function_id, function_name, error
    FROM (SELECT DISTINCT workflow_id, logged_at FROM log_lines
        WHERE message = 'Step start') JOIN operation_outputs USING (workflow_id)
    WHERE completed_at_epoch_ms >= started_at_epoch_ms AND completed_at_epoch_ms >= epoch_us(logged_at) // 1000
      AND child_workflow_id IS NULL AND NOT starts_with(function_name, 'SYS.')
    QUALIFY row_number() OVER (PARTITION BY workflow_id, logged_at ORDER BY completed_at_epoch_ms, function_id) = 1
)
SELECT function_name, count(*) AS logged_steps, sum(tries)::BIGINT AS attempts,
       count(*) FILTER (tries > 1) AS retried_steps,
       count(*) FILTER (tries > 1 AND error IS NULL) AS rescued_steps, max(tries) AS most_attempts
FROM (SELECT *, count(*) AS tries FROM attempts GROUP BY ALL) GROUP BY function_name
