WITH changes AS (
    FROM operation_outputs
    QUALIFY function_name IS DISTINCT FROM lag(function_name) OVER (PARTITION BY workflow_id ORDER BY function_id)
),
sequences AS (SELECT workflow_id, string_agg(function_name, ' > ' ORDER BY function_id) AS names FROM changes
    GROUP BY workflow_id)
SELECT class_name, workflow_name, app_version, coalesce(names, '') AS step_sequence, count(*) AS runs,
       count(*) / sum(count(*)) OVER (PARTITION BY class_name, workflow_name, app_version) AS run_share,
       min(workflow_id) AS example_id
FROM workflow_status LEFT JOIN sequences USING (workflow_id) WHERE status = 'SUCCESS' GROUP BY 1, 2, 3, 4
