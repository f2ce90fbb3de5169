WITH RECURSIVE @{decoded},
parts AS MATERIALIZED (
    SELECT workflow_id, n.id, n.parent, n.key, n.type, n.value ->> '$' AS text,
           n.key LIKE '~#%' AND count(*) OVER (PARTITION BY workflow_id, n.parent) = 1 AS is_tag
    FROM workflows, json_tree(output_doc) n
),
placed AS (
    SELECT workflow_id, id, type, text, []::VARCHAR[] AS path, NULL::VARCHAR AS tag FROM parts WHERE parent IS NULL
    UNION ALL
    SELECT c.workflow_id, c.id, c.type, c.text, if(is_tag, path, list_append(path, regexp_replace(key, '^~:', ''))),
           if(is_tag AND key <> '~#''', substr(key, 3), tag)
    FROM placed p JOIN parts c ON c.workflow_id = p.workflow_id AND c.parent = p.id
)
SELECT workflow_id, path, tag,
       CASE WHEN type IN ('OBJECT', 'ARRAY') THEN 'empty' WHEN type IN ('NULL', 'BOOLEAN') THEN lower(type)
            WHEN type <> 'VARCHAR' THEN 'number'
            ELSE CASE left(text, 2) WHEN '~:' THEN 'keyword' WHEN '~u' THEN 'uuid' WHEN '~f' THEN 'decimal' WHEN '~n'
                THEN 'bigint'
                                    WHEN '~t' THEN 'instant' WHEN '~r' THEN 'uri' ELSE 'string' END END AS kind,
       CASE WHEN kind IN ('string', 'boolean') THEN regexp_replace(text, '^~([~^`])', '\1')
            WHEN type = 'VARCHAR' THEN substr(text, 3) END AS text_value,
       CASE WHEN kind = 'number' THEN try_cast(text AS DOUBLE) END AS number_value
FROM placed p WHERE NOT EXISTS (FROM parts c WHERE c.workflow_id = p.workflow_id AND c.parent = p.id)
UNION ALL
SELECT workflow_id, [], NULL, 'unreadable', NULL, NULL FROM workflows WHERE output IS NOT NULL AND output_doc IS NULL
