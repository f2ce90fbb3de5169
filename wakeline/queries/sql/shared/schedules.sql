@{registry},
installed AS (
    SELECT *, count(*) OVER (PARTITION BY workflow_name) AS contenders
    FROM registry WHERE cron IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY workflow_name ORDER BY definition_id DESC) = 1
),
cron_fields AS (
    SELECT cron, unnest(fields) AS field, generate_subscripts(fields, 1) AS place, len(fields) AS field_count
    FROM (SELECT DISTINCT cron, regexp_split_to_array(cron, ' +') AS fields FROM installed)
),
cron_entries AS (
    SELECT cron, place, [0, 0, 0, 1, 1, 0][place] AS lowest, [59, 59, 23, 31, 12, 7][place] AS highest,
           if(entry LIKE '*%', lowest, try_cast(regexp_extract(entry, '^[0-9]+') AS HUGEINT)) AS a,
           if(entry LIKE '*%', highest, coalesce(try_cast(regexp_extract(entry, '-([0-9]+)', 1) AS HUGEINT), a)) AS b,
           coalesce(try_cast(regexp_extract(entry, '/([0-9]+)', 1) AS HUGEINT), 1) AS n,
           field_count = 6 AND regexp_full_match(entry, '\*|[0-9]+|[0-9]+-[0-9]+|\*/[0-9]+|[0-9]+-[0-9]+/[0-9]+')
               AND lowest <= a AND a <= b AND b <= highest AND n >= 1 AS sound
    FROM (SELECT *, unnest(string_split(field, ',')) AS entry FROM cron_fields)
),
valid_crons AS (SELECT cron FROM cron_entries GROUP BY cron HAVING bool_and(coalesce(sound, false)))
