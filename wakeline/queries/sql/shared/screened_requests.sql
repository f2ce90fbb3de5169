@{registry},
@{cleaned_requests},
screened AS (
    SELECT *,
        CASE WHEN route = 'start' AND workflow_key NOT IN (SELECT workflow_key FROM registry) THEN 'unregistered'
             WHEN opts_form = 'built' THEN NULL
             WHEN route <> 'start' AND queue_name IS NULL THEN 'missing_queue'
             WHEN app_version LIKE ':%' AND app_version <> ':latest' THEN 'bad_version' END AS rejection,
        CASE WHEN opts_form <> 'built' AND app_version = ':latest' THEN (
            SELECT version_id FROM (SELECT version_id, unnest([version_timestamp, pinned_at]) AS moment
                FROM app_versions)
            WHERE moment <= requested_at ORDER BY moment DESC, version_id DESC LIMIT 1
        ) ELSE app_version END AS resolved_version
    FROM cleaned
),
outcomes AS (
    SELECT *, CASE
        WHEN rejection IS NOT NULL THEN rejection
        WHEN workflow_id IN (SELECT workflow_id FROM workflow_status) THEN 'replay'
        WHEN EXISTS (
            FROM screened e
            WHERE e.route = r.route AND e.workflow_id = r.workflow_id AND e.request_id < r.request_id
                AND e.rejection IS NULL
        ) THEN 'replay'
        ELSE 'fresh' END AS outcome,
        regexp_replace(
            sha256(to_json([workflow_key, request_id::VARCHAR, epoch_us(requested_at)::VARCHAR])::VARCHAR),
            '^(.{8})(.{4})(.{3})(.{3})(.{12}).*', '\1-\2-8\3-a\4-\5'
        ) AS derived_id
    FROM screened r
)
