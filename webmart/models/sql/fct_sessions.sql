-- with: wide_sessions
SELECT session_key, user_pseudo_id, ga_session_id, session_date, session_start_at, session_end_at,
       event_count, is_engaged, landing_page, source, medium, campaign, purchases, revenue,
       traffic_source_key
FROM wide_sessions
