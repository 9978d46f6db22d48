WITH moments AS (
    SELECT *, to_json([device_category, operating_system, browser, country])::VARCHAR AS state
    FROM raw_events
    WHERE user_pseudo_id IS NOT NULL AND event_timestamp IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY user_pseudo_id, event_timestamp
        ORDER BY device_category NULLS FIRST, operating_system NULLS FIRST,
                 browser NULLS FIRST, country NULLS FIRST)
), changes AS (
    SELECT * FROM moments
    QUALIFY state IS DISTINCT FROM
            lag(state) OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp)
)
SELECT user_pseudo_id, row_number() OVER visitor AS version,
       device_category, operating_system, browser, country,
       make_timestamp(event_timestamp) AS valid_from,
       make_timestamp(lead(event_timestamp) OVER visitor) AS valid_to
FROM changes
WINDOW visitor AS (PARTITION BY user_pseudo_id ORDER BY event_timestamp)
