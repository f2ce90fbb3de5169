ancestors AS (
    SELECT workflow_id, workflow_id AS ancestor_id, parent_workflow_id AS next_id, 0 AS hops, [workflow_id] AS seen
    FROM workflow_status
    UNION ALL
    SELECT a.workflow_id, p.workflow_id, p.parent_workflow_id, hops + 1, list_append(seen, p.workflow_id)
    FROM ancestors a JOIN workflow_status p ON p.workflow_id = a.next_id
    WHERE NOT list_contains(seen, p.workflow_id)
)
