calls AS (
    SELECT DISTINCT seq, command, workflow_id, greatest(coalesce(max_depth, 10), 0) AS max_depth
    FROM api_calls WHERE command IN ('get_status', 'list_steps', 'get_tree')
),
links AS MATERIALIZED (
    SELECT DISTINCT workflow_id, child_workflow_id FROM operation_outputs
    WHERE child_workflow_id IN (SELECT workflow_id FROM served)
),
walked AS (
    SELECT workflow_id AS root_id, max_depth, workflow_id AS id, 0 AS depth
    FROM calls WHERE command = 'get_tree' AND workflow_id IN (SELECT workflow_id FROM served)
    UNION
    SELECT root_id, max_depth, child_workflow_id, depth + 1
    FROM walked JOIN links ON workflow_id = id
    WHERE depth < least(max_depth, (SELECT count(DISTINCT workflow_id) FROM links))
),
wanted AS (
    SELECT DISTINCT 'get_tree' AS command, root_id AS workflow_id, max_depth, id FROM walked
    UNION
    SELECT command, workflow_id, max_depth, workflow_id FROM calls WHERE command <> 'get_tree'
),
fetched AS (
    SELECT a.*, if(id = a.workflow_id, status, NULL) AS status, true AS is_status, concat(input, output, error) AS text
    FROM wanted a JOIN served w ON w.workflow_id = id WHERE command <> 'list_steps'
    UNION ALL
    SELECT a.*, NULL, false, concat(output, error)
    FROM wanted a JOIN operation_outputs s ON s.workflow_id = id WHERE command <> 'get_status'
),
totals AS (
    SELECT command, workflow_id, max_depth, max(status) AS status, count(*) FILTER (is_status) AS statuses,
           count(*) FILTER (NOT is_status) AS steps, sum(strlen(text)) AS bytes
    FROM fetched GROUP BY ALL
)
SELECT seq, command, workflow_id, status, coalesce(statuses, 0) AS status_rows, coalesce(steps, 0) AS step_rows,
       coalesce(bytes, 0)::BIGINT AS payload_bytes
FROM calls LEFT JOIN totals USING (command, workflow_id, max_depth)
