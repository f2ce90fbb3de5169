WITH links AS (
    SELECT workflow_id, child_workflow_id, count(*) AS mentions,
           min(function_id) FILTER (function_name <> 'SYS.getResult') AS start_function_id,
           min(function_id) FILTER (function_name = 'SYS.getResult') AS await_function_id
    FROM operation_outputs WHERE child_workflow_id IS NOT NULL GROUP BY ALL
)
SELECT l.*, await_function_id IS NOT NULL AS awaited, a.completed_at_epoch_ms - s.started_at_epoch_ms AS wait_ms,
       CASE WHEN awaited THEN a.error IS NOT NULL END AS child_failed
FROM links l
LEFT JOIN operation_outputs s ON s.workflow_id = l.workflow_id AND s.function_id = start_function_id
LEFT JOIN operation_outputs a ON a.workflow_id = l.workflow_id AND a.function_id = await_function_id
