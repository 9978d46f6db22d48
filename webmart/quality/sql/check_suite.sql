-- with: check_not_null, check_unique, check_accepted_values
SELECT 'stg_events' AS model, checked AS column_name, 'not_null' AS check_name,
       (SELECT count(*) FROM check_not_null WHERE column_name = checked) AS failures
FROM (SELECT unnest(['user_pseudo_id', 'ga_session_id', 'event_name']) AS checked)
UNION ALL
SELECT 'stg_events', 'event_name', 'accepted_values', count(*) FROM check_accepted_values
UNION ALL
SELECT mart, key_column, 'unique', (SELECT count(*) FROM check_unique WHERE model = mart)
FROM (VALUES ('fct_events', 'event_key'), ('fct_sessions', 'session_key'),
             ('dim_traffic_source', 'traffic_source_key')) AS marts (mart, key_column)
UNION ALL
SELECT 'fct_events', 'event_key', 'not_null', count(*) - count(event_key) FROM fct_events
UNION ALL
SELECT 'fct_events', 'session_key', 'not_null', count(*) - count(session_key) FROM fct_events
UNION ALL
SELECT 'fct_sessions', 'session_key', 'not_null', count(*) - count(session_key) FROM fct_sessions
UNION ALL
SELECT 'dim_traffic_source', 'traffic_source_key', 'not_null', count(*) - count(traffic_source_key)
FROM dim_traffic_source
UNION ALL
SELECT 'fct_events', 'traffic_source_key', 'relationships', count(traffic_source_key)
FROM fct_events ANTI JOIN dim_traffic_source USING (traffic_source_key)
UNION ALL
SELECT 'fct_sessions', 'traffic_source_key', 'relationships', count(traffic_source_key)
FROM fct_sessions ANTI JOIN dim_traffic_source USING (traffic_source_key)
