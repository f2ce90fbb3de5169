WITH @{latest_version},
runs AS (
    SELECT workflow_id, status, app_version, to_json([class_name, workflow_name]) AS kind,
           status = 'SUCCESS' AND app_version IN (FROM latest) AS proven
    FROM workflow_status
),
moves AS (
    SELECT *, lag(function_name) OVER (PARTITION BY workflow_id ORDER BY function_id) AS previous
    FROM operation_outputs JOIN runs USING (workflow_id)
),
strays AS (
    SELECT workflow_id, min(function_id) AS diverges_at, arg_min(function_name, function_id) AS diverging_step
    FROM moves m
    WHERE kind IN (SELECT kind FROM runs WHERE proven) AND NOT EXISTS (
        FROM moves k
        WHERE k.proven AND k.kind = m.kind AND k.function_name = m.function_name
          AND k.previous IS NOT DISTINCT FROM m.previous
    )
    GROUP BY workflow_id
),
evidence AS (SELECT kind, count(*) FILTER (proven) AS runs_compared FROM runs GROUP BY kind)
SELECT workflow_id, app_version,
       CASE WHEN runs_compared = 0 THEN 'no_evidence'
            WHEN diverges_at IS NULL THEN 'compatible' ELSE 'diverges' END AS verdict,
       runs_compared, diverges_at, diverging_step
FROM runs JOIN evidence USING (kind) LEFT JOIN strays USING (workflow_id) WHERE status = 'PENDING'
