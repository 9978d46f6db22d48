-- with: wide_sessions, dim_traffic_source
SELECT user_pseudo_id, ga_session_id, session_date, s.source, s.medium, s.campaign,
       d.channel_group, device_category, country, is_engaged, purchases, revenue
FROM wide_sessions s
JOIN dim_traffic_source d ON d.traffic_source_key = s.traffic_source_key
