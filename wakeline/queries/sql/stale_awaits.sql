SELECT s.workflow_id, function_id, child_workflow_id, status AS child_status,
       CASE WHEN status NOT IN @{terminal} THEN 'child_unfinished'
            WHEN status IN @{failed} THEN if(s.error IS NULL, 'outcome_differs', NULL)
            WHEN s.error IS NOT NULL THEN 'outcome_differs'
            WHEN coalesce(s.serialization, 'transit_json_verbose') = coalesce(c.serialization, 'transit_json_verbose')
                 AND s.output IS DISTINCT FROM c.output THEN 'result_differs' END AS finding
FROM operation_outputs s JOIN workflow_status c ON c.workflow_id = child_workflow_id
WHERE function_name = 'SYS.getResult' AND finding IS NOT NULL
