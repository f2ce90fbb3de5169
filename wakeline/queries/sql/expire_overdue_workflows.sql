WITH RECURSIVE @{ancestors}
SELECT w.workflow_id, w.status, bearer.deadline_epoch_ms, bearer.workflow_id AS deadline_owner
FROM workflow_status w
JOIN ancestors a ON a.workflow_id = w.workflow_id
JOIN workflow_status bearer ON bearer.workflow_id = a.ancestor_id
WHERE w.status IN @{live} AND bearer.status NOT IN ('SUCCESS', 'ERROR') AND bearer.deadline_epoch_ms < @{snapshot_ms}
QUALIFY row_number() OVER (PARTITION BY w.workflow_id ORDER BY bearer.deadline_epoch_ms, hops > 0, ancestor_id) = 1
