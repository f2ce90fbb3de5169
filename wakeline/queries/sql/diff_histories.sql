WITH plain AS (
    SELECT *, [child_workflow_id] || [coalesce(@{text_base64}, t) FOR t IN [output, error]] AS texts
    FROM (SELECT *, true AS is_old FROM operation_outputs UNION ALL SELECT *, false FROM replay_outputs)
),
reduced AS (
    SELECT workflow_id, function_id, is_old, [
        regexp_replace(
            regexp_replace(replace(t, workflow_id, '<wf>'),
                '~u[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}', '<uuid>', 'g'),
            '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?Z', '<instant>', 'g')
        FOR t IN texts
    ] AS masked,
    [function_name, masked[1], if(function_name = 'SYS.sleep', '<epoch-ms>', masked[2]), masked[3]] AS step
    FROM plain
)
SELECT workflow_id, function_id,
       CASE WHEN n.step IS NULL THEN 'missing' WHEN o.step IS NULL THEN 'extra' ELSE 'changed' END AS change_kind,
       [['function_name', 'child_workflow_id', 'output', 'error'][i] FOR i IN [1, 2, 3, 4]
            IF change_kind = 'changed' AND o.step[i] IS DISTINCT FROM n.step[i]] AS changed_fields,
       o.step[1] AS old_name, n.step[1] AS new_name, o.step[3] AS old_output, n.step[3] AS new_output,
       function_id = min(function_id) OVER (PARTITION BY workflow_id) AS is_first
FROM (FROM reduced WHERE is_old) o FULL JOIN (FROM reduced WHERE NOT is_old) n USING (workflow_id, function_id)
WHERE o.step IS DISTINCT FROM n.step
