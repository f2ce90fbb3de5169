"""Column expressions for workflow history fields: statuses, keys, timestamps, payloads and cron schedules."""
