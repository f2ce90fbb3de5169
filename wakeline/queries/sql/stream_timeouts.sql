WITH watched AS (
    SELECT workflow_id, min(deadline_epoch_ms) FILTER (status = 'PENDING') AS deadline_epoch_ms,
           min(epoch_us(updated_at) // 1000) FILTER (status IN @{terminal}) AS finished_at_ms
    FROM status_feed GROUP BY workflow_id
)
SELECT * FROM watched
WHERE deadline_epoch_ms < (SELECT epoch_us(max(updated_at)) // 1000 FROM status_feed)
  AND (finished_at_ms IS NULL OR finished_at_ms > deadline_epoch_ms)
