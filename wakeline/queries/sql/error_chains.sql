WITH RECURSIVE @{decoded},
links AS (
    SELECT workflow_id, 0 AS link_number, error_doc::JSON AS link FROM workflows WHERE json_type(error_doc) = 'OBJECT'
    UNION ALL
    SELECT workflow_id, link_number + 1, link -> '$."~:ex/cause"' FROM links
    WHERE json_type(link, '$."~:ex/cause"') = 'OBJECT'
)
SELECT workflow_id, link_number,
       CASE WHEN json_type(link, '$."~:ex/class"') = 'VARCHAR' THEN link ->> '$."~:ex/class"' END AS error_class,
       if(json_type(link, '$."~:ex/message"') = 'VARCHAR', link ->> '$."~:ex/message"', 'workflow error') AS message,
       if(json_type(link, '$."~:ex/data"') = 'OBJECT', link ->> '$."~:ex/data"', '{}') AS data_json,
       list_sort(json_keys(data_json)) AS data_keys,
       json_type(link, '$."~:ex/cause"') IS DISTINCT FROM 'OBJECT' AS is_last
FROM links
UNION ALL
SELECT workflow_id, 0, NULL, error, '{}', [], true FROM workflows
WHERE error IS NOT NULL AND json_type(error_doc) IS DISTINCT FROM 'OBJECT'
