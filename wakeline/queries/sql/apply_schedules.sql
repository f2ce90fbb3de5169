WITH @{schedules}
SELECT workflow_name AS schedule_name, definition_id, class_name, cron, schedule_queue AS queue_name, contenders,
       cron IN (FROM valid_crons) AS cron_valid
FROM installed
