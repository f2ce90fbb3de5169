WITH period AS (SELECT epoch(DATE '2025-03-01')::BIGINT AS since, epoch(DATE '2025-03-29')::BIGINT AS until),
@{ticks},
runs AS (
    SELECT *, strftime(make_timestamp(tick_second * 1000000), '%Y-%m-%dT%H:%M:%SZ') AS written,
           'sched-' || workflow_key || '-' || written AS workflow_id
    FROM ticks WHERE tick >= registered_at
)
SELECT workflow_key, tick, workflow_id, if(status IS NULL, 'fresh', 'replay') AS outcome, runs.queue_name,
       if(status IS NULL, '{"~:beat":{"~#time/instant":"' || written || '"}}', w.output) AS output
FROM runs LEFT JOIN workflow_status w USING (workflow_id)
