WITH RECURSIVE roots AS (SELECT workflow_id, 10 AS max_depth FROM workflow_status WHERE parent_workflow_id IS NULL),
@{tree}
SELECT root_id, coalesce(array_to_string(route, '/'), '') AS step_path, workflow_id, depth, path,
       route[-1] AS via_function_id, status
FROM nodes LEFT JOIN workflow_status USING (workflow_id)
