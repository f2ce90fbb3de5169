WITH @{decoded},
asked AS (
    SELECT workflow_id, CASE WHEN input IN (FROM readable) THEN input END AS doc FROM dispatch_requests
    WHERE workflow_key = 'calc/square-batch' AND NOT regexp_full_match(workflow_id, @{blank})
      AND workflow_id NOT IN (SELECT workflow_id FROM workflow_status WHERE status IN @{terminal})
    QUALIFY row_number() OVER (PARTITION BY workflow_id ORDER BY request_id) = 1
),
parents AS (
    SELECT workflow_id, CASE WHEN NOT json_exists(doc, '$."~:n"') THEN 5
                             WHEN json_type(doc, '$."~:n"') LIKE '%BIGINT' THEN try_cast(doc -> '$."~:n"' AS BIGINT) END
                                 AS n
    FROM asked WHERE json_type(doc) = 'OBJECT' AND n IS NOT NULL
),
items AS (
    SELECT p.workflow_id, item, s.workflow_id IS NOT NULL AS replayed,
           CASE WHEN NOT replayed THEN item * item
                WHEN json_type(output_doc, '$."~:squared"') LIKE '%BIGINT'
                    THEN try_cast(output_doc -> '$."~:squared"' AS BIGINT) END AS value
    FROM (SELECT workflow_id, unnest(range(1, n + 1)) AS item FROM parents) p
    LEFT JOIN steps s ON s.workflow_id = p.workflow_id || '|item-' || item AND function_id = 0
)
SELECT workflow_id, count(item) AS n_items, count(*) FILTER (replayed) AS replayed_items,
       coalesce(list(value ORDER BY item) FILTER (item IS NOT NULL), []) AS squares,
       if(count(value) = count(item), 'SUCCESS', 'ERROR') AS status,
       CASE WHEN status = 'SUCCESS' THEN coalesce(sum(value), 0)::BIGINT END AS sum_of_squares
FROM parents LEFT JOIN items USING (workflow_id) GROUP BY workflow_id
