regexp_replace(event_key, '^:([^/]*/)?', '')
