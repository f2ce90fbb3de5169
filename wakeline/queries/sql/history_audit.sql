WITH findings AS (
    SELECT workflow_id, 'unknown_status' AS finding FROM workflow_status
    WHERE status NOT IN @{live} AND status NOT IN @{terminal}
    UNION ALL SELECT workflow_id, 'updated_before_created' FROM workflow_status WHERE updated_at < created_at
    UNION ALL SELECT workflow_id, 'error_missing' FROM workflow_status WHERE status = 'ERROR' AND error IS NULL
    UNION ALL SELECT workflow_id, 'orphan_steps' FROM operation_outputs ANTI JOIN workflow_status USING (workflow_id)
    UNION ALL SELECT workflow_id, 'reversed_steps' FROM operation_outputs
    WHERE completed_at_epoch_ms < started_at_epoch_ms
    UNION ALL SELECT workflow_id, 'untimed_steps' FROM operation_outputs
    WHERE completed_at_epoch_ms IS NULL OR started_at_epoch_ms IS NULL
    UNION ALL SELECT workflow_id, 'step_gaps' FROM operation_outputs s
    WHERE function_id > 0 AND NOT EXISTS (FROM operation_outputs p
        WHERE p.workflow_id = s.workflow_id AND p.function_id = s.function_id - 1)
)
SELECT *, count(*) AS affected FROM findings GROUP BY ALL
