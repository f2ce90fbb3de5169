WITH @{scrubbed}
SELECT * FROM scrubbed
