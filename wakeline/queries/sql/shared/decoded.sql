well_formed AS MATERIALIZED (
    SELECT text FROM (
        SELECT unnest([input, output, error]) AS text FROM workflow_status
        UNION SELECT unnest([output, error]) FROM operation_outputs
        UNION SELECT input FROM dispatch_requests
        UNION SELECT value FROM event_log
    ) WHERE json_valid(text)
),
readable AS MATERIALIZED (
    SELECT text FROM well_formed
    EXCEPT
    SELECT w.text FROM well_formed w, json_tree(w.text) n GROUP BY w.text, n.parent, n.key HAVING count(*) > 1
),
workflow_docs AS (
    SELECT *, coalesce(serialization, 'transit_json_verbose') = 'transit_json_verbose' AS standard,
           CASE WHEN standard AND input IN (FROM readable) THEN input END AS input_doc,
           CASE WHEN standard AND output IN (FROM readable) THEN output END AS output_doc,
           CASE WHEN standard AND error IN (FROM readable) THEN error END AS error_doc
    FROM workflow_status
),
step_docs AS (
    SELECT *, coalesce(serialization, 'transit_json_verbose') = 'transit_json_verbose' AS standard,
           CASE WHEN standard AND output IN (FROM readable) THEN output END AS output_doc,
           CASE WHEN standard AND error IN (FROM readable) THEN error END AS error_doc
    FROM operation_outputs
),
workflows AS (
    SELECT *, if(json_type(error_doc, '$."~:ex/message"') = 'VARCHAR', error_doc ->> '$."~:ex/message"', error)
        AS message
    FROM workflow_docs
),
steps AS (
    SELECT *, if(json_type(error_doc, '$."~:ex/message"') = 'VARCHAR', error_doc ->> '$."~:ex/message"', error)
        AS message,
           if(json_keys(output_doc) = ['~#'''], output_doc -> '$."~#''"', output_doc::JSON) AS scalar,
           CASE WHEN json_type(scalar) LIKE '%BIGINT' THEN try_cast(scalar AS BIGINT) END AS integer_output
    FROM step_docs
)
