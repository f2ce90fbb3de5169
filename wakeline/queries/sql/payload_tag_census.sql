WITH @{decoded},
parts AS (SELECT workflow_id, function_id, function_name, n.key, n.type, n.value ->> '$' AS text
    FROM steps, json_tree(output_doc) n),
tags AS (
    SELECT workflow_id, function_id, function_name, key AS tag FROM parts WHERE key LIKE '~#%'
    UNION ALL
    SELECT workflow_id, function_id, function_name, left(text, 2) FROM parts
    WHERE type = 'VARCHAR' AND regexp_matches(text, '^~[^~^`]')
)
SELECT function_name, tag, count(*) AS occurrences, count(DISTINCT (workflow_id, function_id)) AS steps FROM tags
GROUP BY ALL
