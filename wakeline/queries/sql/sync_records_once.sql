SELECT 'sync-' || c_custkey AS workflow_id, 0::BIGINT AS function_id, 'fetch' AS function_name, c_name AS output,
       1 AS recorded_in_run, NULL::VARCHAR AS sent_value
FROM customer
UNION ALL
SELECT 'sync-' || c_custkey, 1, 'push', NULL, 2, c_name FROM customer
