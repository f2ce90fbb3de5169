WITH RECURSIVE @{payload_places},
merged AS (
    SELECT class_name, workflow_name, source, path, list_sort(list(DISTINCT kind)) AS kinds,
           count(DISTINCT payload) AS payloads
    FROM described JOIN numbered USING (payload) WHERE kind <> '~#''' GROUP BY ALL
)
SELECT * EXCLUDE (present),
       CASE WHEN len(present) <= 1 THEN coalesce(present[1], 'null') WHEN present = ['float', 'integer'] THEN 'float'
            ELSE 'conflict' END AS merged_kind
FROM (SELECT *, list_filter(kinds, lambda kind: kind <> 'null') AS present FROM merged)
