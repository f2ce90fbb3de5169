WITH @{registry}
SELECT * EXCLUDE (registered_at) FROM registry
