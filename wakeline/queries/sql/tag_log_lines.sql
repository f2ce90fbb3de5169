WITH lines AS MATERIALIZED (SELECT *, row_number() OVER () AS line, epoch_us(logged_at) // 1000 AS moment
    FROM log_lines)
SELECT logged_at, l.workflow_id, message, function_id, function_name
FROM lines l LEFT JOIN operation_outputs s
    ON s.workflow_id = l.workflow_id AND moment BETWEEN started_at_epoch_ms AND completed_at_epoch_ms
QUALIFY row_number() OVER (PARTITION BY line ORDER BY started_at_epoch_ms DESC, completed_at_epoch_ms,
    function_id DESC) = 1
