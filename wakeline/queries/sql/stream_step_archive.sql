SELECT make_timestamp(completed_at_epoch_ms * 1000)::DATE AS completed_date, function_name, count(*) AS steps,
       count(error) AS failed_steps, count(DISTINCT workflow_id) AS workflows,
       coalesce(sum(strlen(output)), 0)::BIGINT AS output_bytes
FROM operation_outputs GROUP BY ALL
