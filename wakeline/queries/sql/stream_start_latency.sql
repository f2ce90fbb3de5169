SELECT request_id, r.workflow_id, min(updated_at) AS started_at,
       epoch_us(started_at) // 1000 - epoch_us(requested_at) // 1000 AS latency_ms
FROM dispatch_requests r LEFT JOIN (FROM status_feed WHERE status = 'PENDING') f
    ON f.workflow_id = r.workflow_id AND updated_at BETWEEN requested_at AND requested_at + INTERVAL 1 HOUR
WHERE NOT regexp_full_match(r.workflow_id, @{blank}) AND requested_at >= '2025-03-22 00:00:00+00'
GROUP BY request_id, r.workflow_id, requested_at
