-- with: keyed_events
SELECT event_key, session_key, traffic_source_key, event_date, event_at, event_name,
       user_pseudo_id, ga_session_id, page_location, page_title, event_value, currency
FROM keyed_events
