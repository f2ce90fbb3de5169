mentions AS (
    SELECT workflow_id, child_workflow_id, min(function_id) AS via
    FROM operation_outputs WHERE child_workflow_id IS NOT NULL GROUP BY ALL
),
nodes AS (
    SELECT workflow_id AS root_id, max_depth, workflow_id, 0 AS depth, [workflow_id] AS path, []::BIGINT[] AS route
    FROM roots
    UNION ALL
    SELECT root_id, max_depth, m.child_workflow_id, depth + 1,
           list_append(path, m.child_workflow_id), list_append(route, m.via)
    FROM nodes n JOIN workflow_status USING (workflow_id) JOIN mentions m USING (workflow_id)
    WHERE depth < max_depth AND NOT list_contains(path, m.child_workflow_id)
)
