@{schedules},
allowed AS MATERIALIZED (
    SELECT DISTINCT cron, place, if(place = 6, v % 7, v) AS v
    FROM cron_entries, range(60) r(v)
    WHERE cron IN (FROM valid_crons) AND v BETWEEN a AND b AND (v - a) % greatest(n, 1) = 0
),
tick_days AS MATERIALIZED (
    SELECT cron, d FROM valid_crons c, (SELECT unnest(range(since // 86400, until // 86400 + 1)) AS d FROM period)
    WHERE 3 = (
        SELECT count(*) FROM allowed a
        WHERE a.cron = c.cron AND a.v = CASE a.place
            WHEN 4 THEN day(DATE '1970-01-01' + d::INT)
            WHEN 5 THEN month(DATE '1970-01-01' + d::INT)
            WHEN 6 THEN dayofweek(DATE '1970-01-01' + d::INT) END
    )
),
ticks AS MATERIALIZED (
    SELECT i.workflow_key, i.schedule_queue AS queue_name, i.registered_at,
           d * 86400 + h.v * 3600 + m.v * 60 + s.v AS tick_second, to_timestamp(tick_second) AS tick
    FROM installed i
    JOIN tick_days USING (cron)
    JOIN allowed h ON h.cron = i.cron AND h.place = 3
    JOIN allowed m ON m.cron = i.cron AND m.place = 2
    JOIN allowed s ON s.cron = i.cron AND s.place = 1
    WHERE tick_second >= (SELECT since FROM period) AND tick_second < (SELECT until FROM period)
)
