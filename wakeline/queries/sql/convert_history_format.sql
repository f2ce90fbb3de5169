WITH stored AS (
    SELECT workflow_id, NULL::BIGINT AS function_id, serialization, [input, output, error] AS texts FROM workflow_status
    UNION ALL SELECT workflow_id, function_id, serialization, [NULL, output, error] FROM replay_outputs
),
judged AS MATERIALIZED (
    SELECT *, [@{text_base64} FOR t IN texts] AS decoded,
           CASE WHEN serialization IS NULL OR serialization = 'transit_json_verbose' THEN 'standard'
                WHEN serialization <> 'text_base64' THEN 'no_reader'
                WHEN list_count(decoded) < list_count(texts) THEN 'damaged' ELSE 'converted' END AS outcome,
           if(outcome = 'converted', decoded, texts) AS written, written[3] AS error
    FROM stored
),
well_formed AS MATERIALIZED (SELECT DISTINCT error AS text FROM judged WHERE json_valid(error)),
messages AS (
    SELECT text, text ->> '$."~:ex/message"' AS message FROM well_formed
    WHERE json_type(text, '$."~:ex/message"') = 'VARCHAR' AND text NOT IN (
        SELECT w.text FROM well_formed w, json_tree(w.text) n GROUP BY w.text, n.parent, n.key HAVING count(*) > 1)
)
SELECT workflow_id, function_id, outcome,
       if(outcome = 'converted', 'transit_json_verbose', serialization) AS serialization,
       written[1] AS input, written[2] AS output,
       if(outcome IN ('standard', 'converted'), coalesce(message, error), error) AS error_message
FROM judged LEFT JOIN messages ON text = error
