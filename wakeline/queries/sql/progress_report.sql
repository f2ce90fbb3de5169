WITH @{decoded},
reports AS (
    SELECT workflow_id, ts, CASE WHEN value IN (FROM readable) THEN value END AS doc
    FROM event_log WHERE @{event_name} = 'progress'
    QUALIFY row_number() OVER (PARTITION BY workflow_id ORDER BY ts DESC, seq DESC) = 1
)
SELECT workflow_id, ts AS reported_at,
       CASE WHEN json_type(doc, '$."~:done"') LIKE '%BIGINT' THEN try_cast(doc -> '$."~:done"' AS BIGINT) END AS done,
       CASE WHEN json_type(doc, '$."~:total"') LIKE '%BIGINT' THEN try_cast(doc -> '$."~:total"' AS BIGINT) END
           AS total,
       CASE WHEN total > 0 THEN done / total END AS fraction
FROM workflow_status LEFT JOIN reports USING (workflow_id) WHERE status IN @{live}
