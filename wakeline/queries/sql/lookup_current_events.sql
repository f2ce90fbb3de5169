SELECT c.seq, c.workflow_id, c.event_name, e.seq AS event_seq, e.value
FROM (SELECT *, @{event_name} AS event_name FROM api_calls WHERE command = 'get_event') c
LEFT JOIN (SELECT *, @{event_name} AS event_name FROM event_log) e
    ON e.workflow_id = c.workflow_id AND e.event_name = c.event_name
QUALIFY row_number() OVER (PARTITION BY c.seq ORDER BY e.ts DESC, e.seq DESC) = 1
