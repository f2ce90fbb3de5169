WITH RECURSIVE slowest AS (
    SELECT parent_workflow_id, workflow_id FROM workflow_status c
    WHERE EXISTS (
        FROM operation_outputs s
        WHERE s.workflow_id = c.parent_workflow_id AND s.child_workflow_id = c.workflow_id
            AND function_name = 'SYS.getResult'
    )
    QUALIFY row_number() OVER (PARTITION BY parent_workflow_id ORDER BY updated_at DESC, workflow_id) = 1
),
chain AS (
    SELECT workflow_id AS root_id, 0 AS hop, workflow_id FROM workflow_status
    WHERE parent_workflow_id IS NULL AND workflow_id IN (SELECT parent_workflow_id FROM slowest)
    UNION ALL
    SELECT root_id, hop + 1, s.workflow_id FROM chain c JOIN slowest s ON s.parent_workflow_id = c.workflow_id
)
SELECT root_id, hop, workflow_id, workflow_name,
       epoch_us(updated_at) // 1000 - epoch_us(created_at) // 1000 AS elapsed_ms,
       elapsed_ms - lead(elapsed_ms, 1, 0) OVER (PARTITION BY root_id ORDER BY hop) AS own_ms
FROM chain JOIN workflow_status USING (workflow_id)
