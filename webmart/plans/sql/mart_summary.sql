-- with: keyed_events, fct_sessions, dim_traffic_source, check_suite
SELECT *, (SELECT count(*) FROM check_suite WHERE model = table_name AND failures > 0)
              AS failed_checks
FROM (
    SELECT unnest(['stg_events', 'fct_events']) AS table_name, count(*) AS row_count,
           coalesce(sum(revenue), 0) AS revenue
    FROM keyed_events
    UNION ALL SELECT 'fct_sessions', count(*), coalesce(sum(revenue), 0) FROM fct_sessions
    UNION ALL SELECT 'dim_traffic_source', count(*), NULL FROM dim_traffic_source
)
