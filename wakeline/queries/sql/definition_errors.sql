SELECT definition_id, workflow_key, nullif([code FOR code IN [
    CASE WHEN NOT coalesce(regexp_full_match(workflow_key, '(?s)[^/]+/.+'), false) THEN 'key' END,
    CASE WHEN has_fn IS NOT TRUE THEN 'fn' END,
    CASE WHEN NOT regexp_full_match(max_recovery_attempts, '-?[0-9]{1,9}') THEN 'max_recovery_attempts' END,
    CASE WHEN schedule IS NOT NULL AND schedule.cron IS NULL THEN 'schedule' END
] IF code IS NOT NULL], []) AS errors
FROM workflow_definitions
