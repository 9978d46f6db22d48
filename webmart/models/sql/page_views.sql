-- with: stg_events
SELECT *,
       lag(page) OVER session AS previous_page,
       lead(page) OVER session AS next_page,
       lead(event_timestamp) OVER session - event_timestamp AS micros_spent
FROM (
    SELECT DISTINCT user_pseudo_id, ga_session_id, event_timestamp,
           regexp_extract(page_location, '^[^?#]*') AS page
    FROM stg_events
    WHERE event_name = 'page_view' AND user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL
      AND event_timestamp IS NOT NULL AND page_location IS NOT NULL
)
WINDOW session AS (PARTITION BY user_pseudo_id, ga_session_id ORDER BY event_timestamp, page)
