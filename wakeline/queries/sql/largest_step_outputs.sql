SELECT function_name,
       row_number() OVER (PARTITION BY function_name ORDER BY strlen(output) DESC, workflow_id, function_id)::INT
           AS size_rank,
       workflow_id, function_id, strlen(output) AS output_bytes,
       sum(strlen(output)) OVER (PARTITION BY function_name)::BIGINT AS name_bytes,
       count(*) OVER (PARTITION BY function_name) AS name_steps
FROM operation_outputs WHERE output IS NOT NULL QUALIFY size_rank <= 10
