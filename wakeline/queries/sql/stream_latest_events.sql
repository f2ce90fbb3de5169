SELECT workflow_id, @{event_name} AS event_name, value, ts, seq
FROM event_log QUALIFY row_number() OVER (PARTITION BY workflow_id, event_name ORDER BY ts DESC, seq DESC) = 1
