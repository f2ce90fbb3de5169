WITH fates AS (
    SELECT workflow_id, output, make_timestamp(epoch_us(created_at))::DATE AS created_date,
           CASE WHEN regexp_full_match(workflow_id, @{blank}) THEN 'blank_id'
                WHEN status IN @{live} OR status IN @{terminal} THEN 'stored' ELSE 'unknown_status' END AS disposition
    FROM workflow_status
),
stored AS (
    SELECT 'workflow_status' AS table_name, created_date, disposition, output FROM fates
    UNION ALL
    SELECT 'operation_outputs', created_date, coalesce(disposition, 'no_workflow'), s.output
    FROM operation_outputs s LEFT JOIN fates USING (workflow_id)
)
SELECT table_name, created_date, disposition, count(*) AS row_count,
       coalesce(sum(strlen(output)), 0)::BIGINT AS output_bytes
FROM stored GROUP BY ALL
