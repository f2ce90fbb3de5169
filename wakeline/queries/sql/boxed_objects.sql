WITH @{decoded},
outputs AS (SELECT workflow_id, function_id, output_doc FROM steps UNION ALL SELECT workflow_id, NULL, output_doc
    FROM workflows),
boxes AS (
    SELECT workflow_id, function_id, n.value -> '$."~#java-object"."~:java-object/class"' AS class_doc,
           n.value -> '$."~#java-object"."~:java-object/repr"' AS repr_doc
    FROM outputs, json_tree(output_doc) n WHERE json_keys(n.value) = ['~#java-object']
)
SELECT workflow_id, function_id, CASE WHEN json_type(class_doc) = 'VARCHAR' THEN class_doc ->> '$' END AS boxed_class,
       CASE WHEN json_type(repr_doc) = 'VARCHAR' THEN repr_doc ->> '$' END AS repr, count(*) AS boxes,
       coalesce(boxed_class IN ('java.time.Duration', 'java.time.Instant', 'java.time.OffsetDateTime', 'java.io.File'),
           false)
           AS reconstructable
FROM boxes GROUP BY 1, 2, 3, 4
