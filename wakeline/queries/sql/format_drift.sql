WITH formats AS (
    SELECT workflow_id, coalesce(serialization, 'transit_json_verbose') AS name
    FROM (SELECT workflow_id, serialization FROM workflow_status UNION ALL SELECT workflow_id, serialization
        FROM operation_outputs)
)
SELECT workflow_id, list(DISTINCT name ORDER BY name) AS formats, count(*) AS total_rows,
       count(*) FILTER (name <> 'transit_json_verbose') AS foreign_rows, count(DISTINCT name) > 1 AS mixed
FROM formats GROUP BY workflow_id HAVING foreign_rows > 0
