WITH runs AS (
    SELECT workflow_id, epoch_us(created_at) // 1000 AS created, started_at_epoch_ms AS began,
           epoch_us(updated_at) // 1000 AS ended
    FROM workflow_status WHERE status IN @{terminal} AND began <= ended
),
spans AS (
    SELECT workflow_id, greatest(started_at_epoch_ms, began) AS a, least(completed_at_epoch_ms, ended) AS b,
           child_workflow_id IS NULL AND NOT starts_with(function_name, 'SYS.') AS works,
           function_name = 'SYS.getResult' AS awaits
    FROM operation_outputs JOIN runs USING (workflow_id) WHERE completed_at_epoch_ms >= started_at_epoch_ms AND a < b
),
slices AS (
    SELECT workflow_id, edge, lead(edge) OVER (PARTITION BY workflow_id ORDER BY edge) - edge AS width
    FROM (SELECT DISTINCT workflow_id, unnest([a, b]) AS edge FROM spans)
),
covered AS (
    SELECT workflow_id, edge, width, bool_or(works) AS works, bool_or(awaits) AS awaits
    FROM slices JOIN spans USING (workflow_id) WHERE a <= edge AND edge < b GROUP BY ALL
)
SELECT workflow_id, greatest(began - created, 0) AS queued_ms, ended - began AS run_ms,
       coalesce(sum(width) FILTER (works), 0)::BIGINT AS work_ms,
       coalesce(sum(width) FILTER (awaits AND NOT works), 0)::BIGINT AS await_ms,
       run_ms - work_ms - await_ms AS other_ms
FROM runs LEFT JOIN covered USING (workflow_id) GROUP BY workflow_id, created, began, ended
