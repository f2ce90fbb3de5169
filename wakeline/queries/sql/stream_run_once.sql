SELECT workflow_id, function_id IS NOT NULL AS replayed, if(replayed, s.output, sha256(workflow_id)) AS output, error
FROM (SELECT DISTINCT workflow_id FROM dispatch_requests WHERE NOT regexp_full_match(workflow_id, @{blank}))
LEFT JOIN (FROM operation_outputs WHERE function_id = 0) s USING (workflow_id)
