WITH RECURSIVE served AS (FROM workflow_status),
@{answered_calls}
