WITH RECURSIVE newest AS (FROM status_feed
    QUALIFY row_number() OVER (PARTITION BY workflow_id ORDER BY updated_at DESC, change_id DESC) = 1),
served AS MATERIALIZED (
    SELECT workflow_id, if(w.updated_at IS NULL OR n.updated_at > w.updated_at, n.status, w.status) AS status,
           input, output, error
    FROM workflow_status w FULL JOIN newest n USING (workflow_id)
),
@{answered_calls}
