WITH marks AS (SELECT queue_name, epoch_ms(DATE '2025-03-01') + h * 3600000 AS mark
    FROM work_queues, range(1, 673) r(h)),
stays AS (
    SELECT queue_name, epoch_us(created_at) // 1000 AS entered,
           coalesce(started_at_epoch_ms, if(status = 'ENQUEUED', NULL, epoch_us(updated_at) // 1000)) AS gone
    FROM workflow_status
)
SELECT m.queue_name, make_timestamptz(mark * 1000) AS hour_mark,
       count(entered) FILTER (gone IS NULL OR gone > mark) AS waiting,
       mark - min(entered) FILTER (gone IS NULL OR gone > mark) AS oldest_wait_ms,
       count(entered) FILTER (entered > mark - 3600000) AS arrivals
FROM marks m LEFT JOIN stays s ON s.queue_name = m.queue_name AND entered <= mark GROUP BY m.queue_name, mark
