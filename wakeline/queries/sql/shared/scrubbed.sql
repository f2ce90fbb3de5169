scrubbed AS (
    SELECT workflow_id, function_id, function_name, texts[1] AS child_ref,
           if(function_name = 'SYS.sleep', '<epoch-ms>', texts[2]) AS output, texts[3] AS error
    FROM (
        SELECT *, [
            regexp_replace(
                regexp_replace(replace(t, workflow_id, '<wf>'),
                    '~u[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}', '<uuid>', 'g'),
                '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?Z', '<instant>', 'g')
            FOR t IN [child_workflow_id, output, error]
        ] AS texts
        FROM operation_outputs
    )
)
