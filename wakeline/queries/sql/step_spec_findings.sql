WITH entries AS (
    SELECT call_id, (place - 1)::INT AS option_index, e.opt, coalesce(e.kind, '') AS kind,
           coalesce(e.literal, '') AS literal
    FROM (SELECT call_id, unnest(options) AS e, generate_subscripts(options, 1) AS place FROM step_specs
        WHERE spec_kind = 'map')
)
SELECT call_id, -1 AS option_index, 'invalid-step' AS rule_name, 'error' AS severity FROM step_specs
WHERE spec_kind NOT IN ('string', 'map', 'built', 'computed')
   OR spec_kind = 'string' AND regexp_full_match(coalesce(name, ''), @{blank})
   OR spec_kind = 'map' AND call_id NOT IN (SELECT call_id FROM entries WHERE opt = 'name')
UNION ALL
SELECT call_id, option_index, 'invalid-step', 'error' FROM entries
WHERE opt = 'name' AND kind <> 'computed' AND (kind <> 'string' OR regexp_full_match(literal, @{blank}))
UNION ALL
SELECT call_id, option_index, 'invalid-step-option', 'warning' FROM entries
WHERE opt NOT IN ('name', 'max-attempts', 'retry-interval', 'backoff-rate', 'retry?')
   OR opt = 'max-attempts' AND kind <> 'computed'
       AND NOT (kind = 'integer' AND regexp_full_match(literal, '\+?0*[1-9]\d*'))
   OR opt = 'backoff-rate' AND kind NOT IN ('computed', 'integer', 'float')
   OR opt = 'retry-interval' AND kind IN ('integer', 'float')
UNION ALL
SELECT call_id, -1, 'empty-step-body', 'warning' FROM step_specs WHERE body_size = 0
