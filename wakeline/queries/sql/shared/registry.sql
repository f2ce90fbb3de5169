registry AS (
    SELECT workflow_key, definition_id, registered_at,
           split_part(workflow_key, '/', 1) AS class_name,
           substr(workflow_key, strpos(workflow_key, '/') + 1) AS workflow_name,
           try_cast(max_recovery_attempts AS INT) AS max_recovery_attempts,
           schedule.cron AS cron, schedule.queue AS schedule_queue,
           count(*) OVER (PARTITION BY workflow_key) AS registrations
    FROM workflow_definitions d
    WHERE regexp_full_match(workflow_key, '(?s)[^/]+/.+') AND has_fn
      AND coalesce(regexp_full_match(d.max_recovery_attempts, '-?[0-9]{1,9}'), true)
      AND (schedule IS NULL OR schedule.cron IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY workflow_key ORDER BY definition_id DESC) = 1
)
