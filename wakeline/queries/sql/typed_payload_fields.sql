WITH @{decoded},
invoices AS (
    SELECT workflow_id, coalesce(json_array_length(input_doc) = 1 AND json_type(input_doc, '$[0]') = 'OBJECT', false)
        AS input_ok,
           CASE WHEN input_ok THEN input_doc -> '$[0]' END AS doc,
           doc -> '$."~:due"' AS due, doc -> '$."~:flags"' AS flag_set,
           doc ->> '$."~:plan"' AS plan, doc ->> '$."~:amount"' AS price, due ->> '$."~#time/local-date"' AS due_day
    FROM workflows WHERE class_name = 'billing' AND workflow_name = 'issue-invoice'
)
SELECT workflow_id, input_ok,
       CASE WHEN json_type(doc, '$."~:account"') LIKE '%BIGINT' THEN try_cast(doc -> '$."~:account"' AS BIGINT) END
           AS account,
       CASE WHEN plan LIKE '~:%' THEN substr(plan, 3) END AS plan_name,
       CASE WHEN regexp_full_match(price, '~f[+-]?\d+(\.\d+)?') THEN try_cast(substr(price, 3) AS DECIMAL(18, 2)) END
           AS amount,
       CASE WHEN len(json_keys(due)) = 1 AND regexp_full_match(due_day, '\d{4}-\d\d-\d\d')
           THEN try_cast(due_day AS DATE) END AS due_date,
       CASE WHEN len(json_keys(flag_set)) = 1 AND json_type(flag_set, '$."~#set"') = 'ARRAY'
            THEN list_sort(list_distinct([substr(m, 3) FOR m IN json_extract_string(flag_set, '$."~#set"[*]')
                IF m LIKE '~:%'])) END AS flags
FROM invoices
