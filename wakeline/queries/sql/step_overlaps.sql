WITH timed AS (FROM operation_outputs WHERE completed_at_epoch_ms >= started_at_epoch_ms)
SELECT workflow_id, o.function_id AS outer_function_id, i.function_id AS inner_function_id,
       CASE WHEN i.function_name = 'SYS.getResult' THEN 'await_in_step'
            WHEN i.child_workflow_id IS NOT NULL THEN 'child_start_in_step'
            WHEN i.function_name = 'SYS.sleep' THEN 'sleep_in_step'
            WHEN i.function_name = 'SYS.setEvent' THEN 'event_in_step'
            WHEN i.completed_at_epoch_ms <= o.completed_at_epoch_ms THEN 'nested_step' ELSE 'overlapping_step' END
                AS violation,
       least(i.completed_at_epoch_ms, o.completed_at_epoch_ms) - i.started_at_epoch_ms AS overlap_ms
FROM timed o JOIN timed i USING (workflow_id)
WHERE o.child_workflow_id IS NULL AND NOT starts_with(o.function_name, 'SYS.')
  AND i.started_at_epoch_ms > o.started_at_epoch_ms AND i.started_at_epoch_ms < o.completed_at_epoch_ms
