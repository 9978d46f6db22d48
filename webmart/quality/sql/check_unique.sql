-- with: fct_events, fct_sessions, dim_traffic_source
SELECT model, key_value, count(*) AS n_records
FROM (
    SELECT 'fct_events' AS model, event_key AS key_value FROM fct_events
    UNION ALL SELECT 'fct_sessions', session_key FROM fct_sessions
    UNION ALL SELECT 'dim_traffic_source', traffic_source_key FROM dim_traffic_source
)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
