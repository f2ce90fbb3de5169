WITH RECURSIVE links AS (
    SELECT DISTINCT workflow_id AS parent_id, child_workflow_id AS child_id
    FROM operation_outputs WHERE child_workflow_id IS NOT NULL
),
reach AS (FROM links UNION SELECT r.parent_id, l.child_id FROM reach r JOIN links l ON l.parent_id = r.child_id)
SELECT *, 'missing_child' AS finding FROM links WHERE child_id NOT IN (SELECT workflow_id FROM workflow_status)
UNION ALL
SELECT l.*, 'parent_mismatch' FROM links l JOIN workflow_status ON workflow_id = child_id
WHERE parent_workflow_id IS DISTINCT FROM parent_id
UNION ALL
SELECT l.*, 'cycle' FROM links l JOIN reach r ON r.parent_id = l.child_id AND r.child_id = l.parent_id
UNION ALL
SELECT parent_workflow_id, workflow_id, 'no_step' FROM workflow_status
WHERE parent_workflow_id IS NOT NULL
  AND NOT EXISTS (FROM links WHERE parent_id = parent_workflow_id AND child_id = workflow_id)
