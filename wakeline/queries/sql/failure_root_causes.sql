WITH RECURSIVE @{decoded},
last_steps AS (FROM operation_outputs QUALIFY function_id = max(function_id) OVER (PARTITION BY workflow_id)),
blame AS (
    SELECT s.workflow_id, child_workflow_id FROM last_steps s JOIN workflow_status w USING (workflow_id)
    WHERE w.status = 'ERROR' AND function_name = 'SYS.getResult' AND s.error IS NOT NULL
      AND child_workflow_id IN (SELECT workflow_id FROM workflow_status)
),
walk AS (
    SELECT workflow_id, workflow_id AS origin_id, 0 AS hops, [workflow_id] AS seen FROM workflow_status
    WHERE status = 'ERROR'
    UNION ALL
    SELECT w.workflow_id, child_workflow_id, hops + 1, list_append(seen, child_workflow_id)
    FROM walk w JOIN blame b ON b.workflow_id = origin_id WHERE NOT list_contains(seen, child_workflow_id)
)
SELECT w.workflow_id, origin_id, hops, o.status AS origin_status, o.workflow_name AS origin_name,
       CASE WHEN s.error IS NOT NULL THEN s.function_name END AS origin_step, o.message AS origin_message
FROM walk w JOIN workflows o ON o.workflow_id = origin_id LEFT JOIN last_steps s ON s.workflow_id = origin_id
QUALIFY hops = max(hops) OVER (PARTITION BY w.workflow_id)
