SELECT 'account-' || c_custkey AS workflow_id, count(DISTINCT o_orderkey) AS children,
       count(o_orderkey) FILTER (l_orderkey IS NULL) AS failed_children,
       workflow_id || '|' || min(o_orderkey) FILTER (l_orderkey IS NULL) AS first_failed_id,
       if(failed_children > 0, 'ERROR', 'SUCCESS') AS status, count(l_orderkey) AS line_count,
       count(DISTINCT l_suppkey) AS suppliers, max(l_shipdate)::DATE AS last_shipped
FROM customer LEFT JOIN orders ON o_custkey = c_custkey LEFT JOIN lineitem ON l_orderkey = o_orderkey
GROUP BY c_custkey
