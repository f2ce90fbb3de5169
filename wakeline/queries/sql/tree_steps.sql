WITH RECURSIVE roots AS (SELECT workflow_id, 3 AS max_depth FROM workflow_status WHERE parent_workflow_id IS NULL),
@{tree}
SELECT n.root_id, coalesce(array_to_string(n.route, '/'), '') AS step_path, s.function_id, n.workflow_id, n.depth,
       s.function_name, s.child_workflow_id, c.root_id IS NOT NULL AS expanded,
       c.root_id IS NOT NULL AND c.workflow_id NOT IN (SELECT workflow_id FROM workflow_status) AS child_missing
FROM nodes n
JOIN workflow_status w ON w.workflow_id = n.workflow_id
JOIN operation_outputs s ON s.workflow_id = n.workflow_id
LEFT JOIN nodes c ON c.root_id = n.root_id AND c.route = list_append(n.route, s.function_id)
