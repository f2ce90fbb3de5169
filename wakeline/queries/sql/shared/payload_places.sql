@{decoded},
sourced AS (
    SELECT class_name, workflow_name, app_version, 'input' AS source, input_doc AS doc FROM workflow_docs
    UNION ALL
    SELECT class_name, workflow_name, app_version, 'output', output_doc FROM workflow_docs
    UNION ALL
    SELECT class_name, workflow_name, app_version, 'step:' || function_name, output_doc
    FROM step_docs JOIN workflow_status USING (workflow_id)
    WHERE child_workflow_id IS NULL AND NOT starts_with(function_name, 'SYS.')
),
numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS payload FROM sourced WHERE doc IS NOT NULL),
parts AS MATERIALIZED (
    SELECT payload, n.id, n.parent, n.key, n.type, n.value ->> '$' AS text,
           n.key LIKE '~#%' AND count(*) OVER (PARTITION BY payload, n.parent) = 1 AS is_tag
    FROM numbered, json_tree(doc) n
),
placed AS (
    SELECT payload, id, type, text, ['$'] AS trail FROM parts WHERE parent IS NULL
    UNION ALL
    SELECT c.payload, c.id, c.type, c.text,
           trail || CASE WHEN p.type = 'ARRAY' THEN ['[]'] WHEN is_tag AND key = '~#''' THEN [] ELSE ['.' || key] END
    FROM placed p JOIN parts c ON c.payload = p.payload AND c.parent = p.id
),
described AS (
    SELECT p.payload, trail, array_to_string(trail, '') AS path,
           CASE WHEN tag.key IS NOT NULL THEN tag.key
                WHEN p.type IN ('OBJECT', 'ARRAY', 'NULL', 'BOOLEAN') THEN lower(p.type)
                WHEN p.type LIKE '%BIGINT' AND try_cast(p.text AS BIGINT) IS NOT NULL THEN 'integer'
                WHEN p.type <> 'VARCHAR' THEN 'float'
                ELSE CASE left(p.text, 2) WHEN '~:' THEN 'keyword' WHEN '~u' THEN 'uuid' WHEN '~f' THEN 'decimal'
                          WHEN '~n' THEN 'bigint' WHEN '~t' THEN 'instant' WHEN '~r' THEN 'uri' ELSE 'string' END
           END AS kind
    FROM placed p LEFT JOIN (FROM parts WHERE is_tag) tag ON tag.payload = p.payload AND tag.parent = p.id
)
