WITH period AS (SELECT epoch(TIMESTAMP '2025-03-30 12:00')::BIGINT AS since,
    epoch(TIMESTAMP '2025-04-01 12:00')::BIGINT AS until),
@{ticks}
SELECT workflow_key, tick, row_number() OVER (PARTITION BY workflow_key ORDER BY tick) AS tick_number, queue_name
FROM ticks
