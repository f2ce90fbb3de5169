WITH RECURSIVE @{ancestors},
members AS (
    SELECT ancestor_id AS root_id, status, updated_at,
           (SELECT count(*) FROM operation_outputs s WHERE s.workflow_id = a.workflow_id) AS steps,
           (SELECT count(DISTINCT seq) FROM event_log e WHERE e.workflow_id = a.workflow_id) AS event_writes
    FROM ancestors a JOIN workflow_status USING (workflow_id) WHERE next_id IS NULL
)
SELECT root_id, count(*) AS workflows, sum(steps)::BIGINT AS steps, sum(event_writes)::BIGINT AS event_writes,
       max(updated_at) AS last_updated_at
FROM members GROUP BY root_id HAVING bool_and(status IN @{terminal} AND updated_at < '2025-03-15 00:00:00+00')
