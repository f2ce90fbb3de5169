WITH writes AS (SELECT DISTINCT *, @{event_name} AS event_name FROM event_log)
SELECT workflow_id, event_name, value, ts, seq, count(*) OVER (PARTITION BY workflow_id, event_name) AS writes
FROM writes QUALIFY row_number() OVER (PARTITION BY workflow_id, event_name ORDER BY ts DESC, seq DESC) = 1
