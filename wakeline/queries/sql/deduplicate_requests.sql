WITH requests AS (
    SELECT DISTINCT request_id, requested_at, queue_name, deduplication_id,
           NOT regexp_full_match(queue_name, @{blank}) AND NOT regexp_full_match(deduplication_id, @{blank}) AS grouped
    FROM dispatch_requests
),
verdicts AS (
    SELECT request_id, if(
        grouped,
        first_value(request_id) OVER (PARTITION BY queue_name, deduplication_id ORDER BY requested_at, request_id),
        request_id
    ) AS kept_request_id
    FROM requests
)
SELECT request_id, request_id = kept_request_id AS kept, kept_request_id FROM verdicts
