WITH RECURSIVE @{payload_places},
found AS MATERIALIZED (
    SELECT to_json([class_name, workflow_name, source])::VARCHAR AS origin, class_name, workflow_name, source,
           app_version, trail, list_sort(list(DISTINCT kind)) AS kinds, count(DISTINCT payload) AS payloads,
           count(DISTINCT payload) FILTER (kind = 'object') AS objects
    FROM described JOIN numbered USING (payload) WHERE kind <> '~#''' GROUP BY ALL
),
pairs AS (
    SELECT origin, class_name, workflow_name, source, app_version,
           lag(app_version) OVER (PARTITION BY origin ORDER BY version_timestamp NULLS FIRST, app_version)
               AS previous_version
    FROM found JOIN app_versions ON version_id = app_version WHERE len(trail) = 1
    QUALIFY previous_version IS NOT NULL
),
paths AS (
    SELECT DISTINCT p.*, trail, if(trail[-1] LIKE '.%' AND trail[-1] NOT LIKE '.~#%', trail[:-2], NULL) AS above
    FROM pairs p JOIN found f ON f.origin = p.origin AND f.app_version IN (p.previous_version, p.app_version)
),
compared AS (
    SELECT p.*, b.kinds AS kinds_before, a.kinds AS kinds, coalesce(b.payloads, 0) AS payloads_before,
           coalesce(a.payloads, 0) AS payloads, coalesce(hb.objects > 0 AND ha.objects > 0, false) AS held,
           coalesce(held AND b.payloads = hb.objects, false) AS was_required,
           coalesce(held AND a.payloads = ha.objects, false) AS is_required
    FROM paths p
    LEFT JOIN found b ON b.origin = p.origin AND b.app_version = p.previous_version AND b.trail = p.trail
    LEFT JOIN found a ON a.origin = p.origin AND a.app_version = p.app_version AND a.trail = p.trail
    LEFT JOIN found hb ON hb.origin = p.origin AND hb.app_version = p.previous_version AND hb.trail = p.above
    LEFT JOIN found ha ON ha.origin = p.origin AND ha.app_version = p.app_version AND ha.trail = p.above
)
SELECT class_name, workflow_name, source, previous_version, app_version, array_to_string(trail, '') AS path,
       CASE WHEN held AND kinds_before IS NULL THEN 'added' WHEN held AND kinds IS NULL THEN 'removed'
            WHEN kinds_before <> kinds THEN 'retyped' WHEN is_required > was_required THEN 'now_required'
            WHEN was_required > is_required THEN 'now_optional' END AS change,
       kinds_before, kinds, payloads_before, payloads,
       is_required > was_required OR coalesce(len(list_filter(kinds_before, lambda kind:
           NOT list_contains(kinds, kind) AND NOT (kind = 'integer' AND list_contains(kinds, 'float')))), 0) > 0
           AS breaks_upgrade,
       was_required > is_required OR coalesce(len(list_filter(kinds, lambda kind:
           NOT list_contains(kinds_before, kind) AND NOT (kind = 'integer' AND list_contains(kinds_before, 'float')))),
           0) > 0 AS breaks_rollback,
       (SELECT count(*) FROM workflow_status w
        WHERE status IN ('PENDING', 'ENQUEUED') AND w.class_name IS NOT DISTINCT FROM c.class_name
          AND w.workflow_name = c.workflow_name AND w.app_version = c.previous_version) AS in_flight
FROM compared c WHERE change IS NOT NULL
