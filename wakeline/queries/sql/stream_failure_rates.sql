SELECT queue_name, make_timestamptz((epoch_us(updated_at) // 900000000 - earlier) * 900000000) AS window_start,
       count(*) AS finished, count(*) FILTER (status <> 'SUCCESS') AS failed, failed / finished AS failure_rate
FROM (SELECT DISTINCT * FROM status_feed WHERE status IN @{terminal}), range(4) r(earlier) GROUP BY 1, 2
