SELECT queue_name, status, count(*) AS workflows, min(updated_at) AS oldest_updated_at
FROM (FROM status_feed QUALIFY row_number()
    OVER (PARTITION BY workflow_id ORDER BY updated_at DESC, change_id DESC) = 1)
GROUP BY ALL
