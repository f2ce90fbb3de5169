WITH specs AS (
    SELECT *, if(spec_kind = 'map', options, NULL) AS entries,
           [e FOR e IN entries IF e.opt = 'name'] AS names,
           [e FOR e IN entries IF e.opt = 'max-attempts'] AS attempts,
           [e FOR e IN entries IF e.opt = 'retry-interval'] AS intervals,
           [e FOR e IN entries IF e.opt = 'backoff-rate'] AS rates
    FROM step_specs
),
named AS (
    SELECT *, CASE WHEN spec_kind IN ('string', 'built') THEN name WHEN names[-1].kind = 'string'
        THEN names[-1].literal END AS step_name,
           CASE WHEN spec_kind = 'computed' OR names[-1].kind = 'computed' THEN 'unknown'
                WHEN NOT regexp_full_match(step_name, @{blank}) THEN 'ok' ELSE 'rejected' END AS outcome
    FROM specs
),
settings AS (
    SELECT call_id, step_name,
           CASE WHEN spec_kind <> 'built' AND attempts[-1] IS NULL THEN 1
                WHEN attempts[-1].kind = 'integer' AND regexp_full_match(attempts[-1].literal, '[+-]?\d+')
                THEN try_cast(attempts[-1].literal AS BIGINT) END AS max_attempts,
           CASE WHEN intervals[-1].kind = 'duration' AND regexp_full_match(intervals[-1].literal, '[+-]?\d+')
                THEN try_cast(intervals[-1].literal AS BIGINT) END AS retry_interval_ms,
           CASE WHEN rates[-1].kind = 'integer' AND regexp_full_match(rates[-1].literal, '[+-]?\d+')
                  OR rates[-1].kind = 'float' AND regexp_full_match(rates[-1].literal, '[-+.\deE]+')
                THEN try_cast(rates[-1].literal AS DOUBLE) END AS backoff_rate
    FROM named WHERE outcome = 'ok'
)
SELECT call_id, outcome, settings.* EXCLUDE (call_id) FROM named LEFT JOIN settings USING (call_id)
