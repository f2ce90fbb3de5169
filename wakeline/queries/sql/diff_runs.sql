WITH @{scrubbed},
pairs AS (
    SELECT workflow_id,
           first_value(workflow_id) OVER (PARTITION BY class_name, workflow_name, input ORDER BY created_at,
               workflow_id) AS baseline_id
    FROM workflow_status WHERE status = 'SUCCESS' AND parent_workflow_id IS NULL AND input IS NOT NULL
    QUALIFY workflow_id <> baseline_id
),
baseline AS (
    SELECT p.workflow_id, function_id, baseline_id, function_name, child_ref, output
    FROM pairs p JOIN scrubbed s ON s.workflow_id = baseline_id
),
rerun AS (SELECT workflow_id, function_id, baseline_id, function_name, child_ref, output
    FROM pairs JOIN scrubbed USING (workflow_id))
SELECT workflow_id, 'baseline' AS side, * EXCLUDE (workflow_id) FROM (FROM baseline EXCEPT FROM rerun)
UNION ALL
SELECT workflow_id, 'rerun', * EXCLUDE (workflow_id) FROM (FROM rerun EXCEPT FROM baseline)
