WITH RECURSIVE @{ancestors},
step_counts AS (SELECT workflow_id, count(*) AS steps FROM operation_outputs GROUP BY ALL)
SELECT ancestor_id AS workflow_id, count(*) AS descendants,
       count(*) FILTER (d.status IN @{live}) AS live_descendants,
       count(*) FILTER (d.status IN @{failed}) AS failed_descendants,
       coalesce(sum(steps), 0)::BIGINT AS descendant_steps, max(hops) AS height, max(d.updated_at) AS last_updated_at,
       w.status IN @{terminal} AND live_descendants > 0 AS left_running
FROM ancestors a
JOIN workflow_status d ON d.workflow_id = a.workflow_id
JOIN workflow_status w ON w.workflow_id = ancestor_id
LEFT JOIN step_counts s ON s.workflow_id = a.workflow_id
WHERE hops > 0 GROUP BY ancestor_id, w.status
