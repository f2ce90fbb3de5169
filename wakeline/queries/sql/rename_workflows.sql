WITH renamings(old_class, old_name, new_class, new_name) AS (
    VALUES ('legacy', 'sync-ledger', 'billing', 'sync-ledger'), ('archive', 'reindex-shard', 'search', 'index-shard'),
           (NULL, 'tidy-up', 'ops', 'tidy-spool')
),
renamed AS (
    FROM workflow_status JOIN renamings ON class_name IS NOT DISTINCT FROM old_class AND workflow_name = old_name
),
changed AS (
    SELECT workflow_id, NULL::BIGINT AS function_id, concat_ws('/', old_class, old_name) AS old_name,
           new_class || '/' || new_name AS new_name
    FROM renamed
    UNION ALL
    SELECT s.workflow_id, function_id, old_name, new_name
    FROM operation_outputs s JOIN renamed r ON r.workflow_id = s.child_workflow_id AND function_name = old_name
    WHERE function_name <> 'SYS.getResult' AND old_name <> new_name
)
SELECT *, workflow_id IN (SELECT workflow_id FROM workflow_status WHERE status IN @{live}) AS in_flight FROM changed
