-- with: keyed_events
-- Everything that any report needs to know about a session.
SELECT * EXCLUDE (opening), opening.*
FROM (
    SELECT any_value(session_key) AS session_key, user_pseudo_id, ga_session_id,
           min(event_date) AS session_date, count(*) AS event_count,
           min(event_at) AS session_start_at, max(event_at) AS session_end_at,
           max(session_engaged) AS is_engaged, sum(revenue) AS revenue,
           count(*) FILTER (event_name = 'purchase') AS purchases,
           first(page_location ORDER BY event_at, page_location)
               FILTER (event_at IS NOT NULL AND page_location IS NOT NULL) AS landing_page,
           first(device_category ORDER BY event_at, device_category)
               FILTER (event_at IS NOT NULL AND device_category IS NOT NULL) AS device_category,
           first(country ORDER BY event_at, country)
               FILTER (event_at IS NOT NULL AND country IS NOT NULL) AS country,
           first(struct_pack(source, medium, campaign, traffic_source_key, channel_group)
                 ORDER BY event_at, source, medium, campaign)
               FILTER (event_at IS NOT NULL) AS opening
    FROM keyed_events
    GROUP BY user_pseudo_id, ga_session_id
)
