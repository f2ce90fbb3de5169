SELECT 'order-' || o_orderkey AS workflow_id, 'tenant-' || o_custkey AS queue_partition_key,
       coalesce(try_cast(regexp_extract(o_orderpriority, '^[0-9]') AS INT), 0) AS priority,
       '[{"~:order":' || o_orderkey
           || ',"~:urgency":' || coalesce(to_json(regexp_replace(o_orderpriority, '^([~^`])', '~\1'))::VARCHAR, 'null')
           || ',"~:placed":' || coalesce('{"~#time/local-date":"' || o_orderdate::DATE || '"}', 'null') || '}]' AS input
FROM orders WHERE o_orderstatus = 'O'
