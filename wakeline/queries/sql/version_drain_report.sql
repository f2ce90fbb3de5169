WITH ids AS (SELECT version_id FROM app_versions UNION SELECT app_version FROM workflow_status
    WHERE app_version IS NOT NULL),
@{latest_version},
counted AS (
    SELECT version_id, version_name, version_timestamp, created_at, version_id IN (FROM latest) AS is_latest,
           (SELECT count(*) FROM workflow_status WHERE app_version = version_id) AS workflows,
           (SELECT count(*) FROM workflow_status WHERE app_version = version_id AND status IN @{live})
               AS live_workflows,
           (SELECT count(*) FROM executors WHERE app_version = version_id) AS executor_count
    FROM ids LEFT JOIN app_versions USING (version_id)
)
SELECT *, CASE WHEN live_workflows = 0 THEN 'drained' WHEN executor_count = 0 THEN 'stranded' ELSE 'serving' END
    AS drain_state
FROM counted
