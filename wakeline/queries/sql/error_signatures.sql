WITH RECURSIVE @{decoded},
links AS (
    SELECT workflow_id, function_name, completed_at_epoch_ms, error, error_doc::JSON AS link FROM steps
    WHERE error IS NOT NULL AND child_workflow_id IS NULL AND NOT starts_with(function_name, 'SYS.')
    UNION ALL
    SELECT * REPLACE (link -> '$."~:ex/cause"' AS link) FROM links WHERE json_type(link, '$."~:ex/cause"') = 'OBJECT'
),
causes AS (
    SELECT *, CASE WHEN json_type(link, '$."~:ex/class"') = 'VARCHAR' THEN link ->> '$."~:ex/class"' END AS error_class,
           CASE WHEN json_type(link, '$."~:ex/message"') = 'VARCHAR' THEN link ->> '$."~:ex/message"'
                WHEN json_type(link) = 'OBJECT' THEN 'workflow error' ELSE error END AS message,
           translate(message, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
           regexp_replace(regexp_replace(lowered, '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}', '<uuid>', 'g'), '\d+',
               '<n>', 'g') AS masked
    FROM links WHERE json_type(link, '$."~:ex/cause"') IS DISTINCT FROM 'OBJECT'
)
SELECT error_class, trim(regexp_replace(masked, '[ \t\r\n]+', ' ', 'g'), ' ') AS signature, count(*) AS failures,
       count(DISTINCT workflow_id) AS workflows, count(DISTINCT function_name) AS step_names,
       min(completed_at_epoch_ms) AS first_ms, max(completed_at_epoch_ms) AS last_ms
FROM causes GROUP BY 1, 2
