SELECT (3 - grouping(queue_name) - grouping(workflow_name) - grouping(app_version))::INT AS group_level,
       queue_name, workflow_name, app_version, count(*) AS workflows,
       count(*) FILTER (status IN @{live}) AS in_progress,
       count(*) FILTER (status IN @{failed}) AS failed,
       count(*) FILTER (status IN @{terminal}) AS terminal,
       count(*) FILTER (status NOT IN @{terminal} AND status NOT IN @{live}) AS unknown_status
FROM workflow_status GROUP BY ROLLUP (queue_name, workflow_name, app_version)
