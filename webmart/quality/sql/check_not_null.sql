-- with: stg_events
SELECT column_name, event_date, event_timestamp, event_name, user_pseudo_id, ga_session_id,
       page_location
FROM (
    SELECT 'user_pseudo_id' AS column_name, * FROM stg_events WHERE user_pseudo_id IS NULL
    UNION ALL SELECT 'ga_session_id', * FROM stg_events WHERE ga_session_id IS NULL
    UNION ALL SELECT 'event_name', * FROM stg_events WHERE event_name IS NULL
)
