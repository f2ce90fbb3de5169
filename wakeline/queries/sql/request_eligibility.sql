SELECT DISTINCT request_id, epoch_us(requested_at) // 1000 + coalesce(delay_ms, 0) AS not_before_ms,
       least(epoch_us(deadline) // 1000, started_at_epoch_ms + r.timeout_ms) AS expires_at_ms,
       CASE WHEN expires_at_ms <= @{snapshot_ms} THEN 'expired'
            WHEN not_before_ms > @{snapshot_ms} THEN 'delayed' ELSE 'ready' END AS eligibility,
       coalesce(expires_at_ms <= not_before_ms, false) AS never_runnable
FROM dispatch_requests r LEFT JOIN workflow_status USING (workflow_id)
