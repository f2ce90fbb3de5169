WITH @{decoded},
children AS (
    SELECT DISTINCT s.workflow_id, s.child_workflow_id, w.status,
           CASE WHEN w.status = 'SUCCESS' AND json_type(w.output_doc, '$."~:units"') LIKE '%BIGINT'
                THEN try_cast(w.output_doc -> '$."~:units"' AS BIGINT) END AS units
    FROM operation_outputs s LEFT JOIN workflows w ON w.workflow_id = s.child_workflow_id
    WHERE s.child_workflow_id IS NOT NULL
)
SELECT workflow_id, count(*) AS children, count(*) FILTER (status = 'SUCCESS') AS succeeded,
       count(*) FILTER (status IN @{failed}) AS failed,
       count(*) FILTER (status IS NULL OR status NOT IN @{terminal}) AS outstanding,
       count(units) AS contributing, coalesce(sum(units), 0)::BIGINT AS total_units,
       first(child_workflow_id ORDER BY units DESC, child_workflow_id) FILTER (units IS NOT NULL) AS top_child_id
FROM children GROUP BY workflow_id
