WITH RECURSIVE commands AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY workflow_id ORDER BY ts, seq) AS turn
    FROM (SELECT DISTINCT * FROM api_calls WHERE command IN ('cancel', 'resume') AND workflow_id IS NOT NULL)
),
states AS (
    SELECT workflow_id, status AS old_status, status AS new_status, 0::BIGINT AS commands,
           0::BIGINT AS effective_commands,
           NULL::TIMESTAMPTZ AS changed_at
    FROM commands LEFT JOIN workflow_status USING (workflow_id) WHERE turn = 1
    UNION ALL
    SELECT workflow_id, old_status, coalesce(moved_to, new_status), turn,
           effective_commands + (moved_to IS NOT NULL)::INT,
           if(moved_to IS NULL, changed_at, ts)
    FROM (
        SELECT s.*, turn, ts, CASE
            WHEN command = 'cancel' AND new_status NOT IN @{terminal} THEN 'CANCELLED'
            WHEN command = 'resume' AND new_status IN ('CANCELLED', 'MAX_RECOVERY_ATTEMPTS_EXCEEDED') THEN 'PENDING' END
                AS moved_to
        FROM states s JOIN commands c ON c.workflow_id = s.workflow_id AND turn = s.commands + 1
    )
)
SELECT * FROM states QUALIFY commands = max(commands) OVER (PARTITION BY workflow_id)
