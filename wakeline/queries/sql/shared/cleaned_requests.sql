cleaned AS (
    SELECT DISTINCT * REPLACE (
        if(opts_form <> 'built' AND regexp_full_match(workflow_id, blank), NULL, workflow_id) AS workflow_id,
        if(opts_form <> 'built' AND regexp_full_match(queue_name, blank), NULL, queue_name) AS queue_name,
        if(opts_form <> 'built' AND regexp_full_match(deduplication_id, blank), NULL, deduplication_id)
            AS deduplication_id,
        if(opts_form <> 'built' AND regexp_full_match(app_version, blank), NULL, app_version) AS app_version,
        if(opts_form <> 'built' AND regexp_full_match(queue_partition_key, blank), NULL, queue_partition_key)
            AS queue_partition_key),
        if(contains(workflow_key, '/'), split_part(workflow_key, '/', 1), NULL) AS class_name,
        substr(workflow_key, strpos(workflow_key, '/') + 1) AS workflow_name
    FROM (SELECT *, @{blank} AS blank FROM dispatch_requests)
)
