WITH pins(version_id, moment) AS (
    VALUES ('4.2.1', TIMESTAMPTZ '2025-03-26 00:00:00+00'), ('5.0.0', '2025-03-27 00:00:00+00'),
           ('4.9.0', '2025-03-28 00:00:00+00')
),
promotions AS (
    SELECT version_id, unnest([version_timestamp, pinned_at]) AS given,
           unnest([version_timestamp, coalesce(moment, pinned_at)]) AS stored
    FROM app_versions LEFT JOIN pins USING (version_id)
)
SELECT request_id,
       first(version_id ORDER BY given DESC, version_id DESC) FILTER (given <= requested_at) AS version_before,
       first(version_id ORDER BY stored DESC, version_id DESC) FILTER (stored <= requested_at) AS version_after,
       version_before IS DISTINCT FROM version_after AS rerouted
FROM dispatch_requests LEFT JOIN promotions ON true
WHERE app_version = ':latest' AND opts_form <> 'built' GROUP BY request_id
