WITH RECURSIVE @{ancestors},
ends AS (
    SELECT *, CASE WHEN next_id IS NULL THEN 'rooted' WHEN list_contains(seen, next_id) THEN 'cyclic'
        ELSE 'dangling' END AS ancestry
    FROM ancestors QUALIFY hops = max(hops) OVER (PARTITION BY workflow_id)
)
SELECT e.workflow_id, ancestry, r.workflow_id AS root_id, r.workflow_name AS root_name,
       CASE WHEN ancestry <> 'cyclic' THEN hops END AS depth
FROM ends e LEFT JOIN workflow_status r ON r.workflow_id = if(ancestry = 'cyclic', NULL, ancestor_id)
