WITH @{decoded},
awaited AS (
    SELECT workflow_id, function_id, error IS NOT NULL AS failed,
           if(failed, 0, coalesce(
               CASE WHEN json_type(output_doc, '$."~:squared"') LIKE '%BIGINT'
                    THEN try_cast(output_doc -> '$."~:squared"' AS BIGINT) END,
               CASE WHEN json_type(output_doc, '$."~:units"') LIKE '%BIGINT'
                    THEN try_cast(output_doc -> '$."~:units"' AS BIGINT) END,
               0))::HUGEINT AS value,
           count(*) FILTER (error IS NULL) OVER (PARTITION BY workflow_id ORDER BY function_id) AS successes_so_far
    FROM step_docs WHERE function_name = 'SYS.getResult'
),
worst_runs AS (
    SELECT workflow_id, count(*) AS length, min(function_id) AS start
    FROM awaited WHERE failed GROUP BY workflow_id, successes_so_far
    QUALIFY row_number() OVER (PARTITION BY workflow_id ORDER BY length DESC, start) = 1
),
folded AS (
    SELECT workflow_id, count(*) AS results,
           list_reduce(list_prepend(0, list(value ORDER BY function_id)),
                       lambda total, next: ((total * 31 + next) % 1000000007 + 1000000007) % 1000000007) AS checksum
    FROM awaited GROUP BY workflow_id
)
SELECT workflow_id, results, checksum::BIGINT AS checksum, coalesce(length, 0) AS longest_failure_run,
       start AS failure_run_start
FROM folded LEFT JOIN worst_runs USING (workflow_id)
