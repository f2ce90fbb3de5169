WITH children AS (
    SELECT workflow_id, child_workflow_id, bool_or(function_name = 'SYS.getResult') AS awaited,
           bool_or(function_name = 'SYS.getResult' AND error IS NOT NULL) AS erred,
           max(completed_at_epoch_ms) FILTER (function_name = 'SYS.getResult') AS result_ms
    FROM operation_outputs WHERE child_workflow_id IS NOT NULL GROUP BY ALL
    HAVING bool_or(function_name <> 'SYS.getResult')
)
SELECT workflow_id, count(*) AS started, count(*) FILTER (awaited) AS gathered, count(*) FILTER (erred) AS failed,
       bool_and(awaited) AS complete, max(result_ms) AS last_result_ms
FROM children GROUP BY workflow_id
