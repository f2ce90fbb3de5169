WITH requests AS (SELECT DISTINCT * FROM dispatch_requests WHERE NOT regexp_full_match(workflow_id, @{blank})),
compared AS (
    SELECT workflow_id, request_id,
           workflow_key <> first_value(workflow_key) OVER w OR input IS DISTINCT FROM first_value(input) OVER w
               AS differs
    FROM requests WINDOW w AS (PARTITION BY workflow_id ORDER BY request_id)
)
SELECT workflow_id, min(request_id) AS first_request_id, count(*) AS requests, count(*) FILTER (differs) AS conflicts,
       min(request_id) FILTER (differs) AS first_conflict_id, status AS recorded_status
FROM compared LEFT JOIN workflow_status USING (workflow_id) GROUP BY workflow_id, status HAVING conflicts > 0
