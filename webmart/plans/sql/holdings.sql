-- with: fct_sessions of accepted_events, dim_traffic_source of accepted_events
SELECT unnest(['landing', 'raw']) AS table_name, count(*) AS n_rows,
       count(DISTINCT user_pseudo_id) AS visitors
FROM raw_events
UNION ALL
SELECT 'quarantine', count(*), count(DISTINCT user_pseudo_id)
FROM (FROM raw_events EXCEPT ALL FROM accepted_events)
UNION ALL
SELECT 'fct_events', count(*), count(DISTINCT user_pseudo_id) FROM accepted_events
UNION ALL
SELECT 'fct_sessions', count(*), count(DISTINCT user_pseudo_id) FROM fct_sessions_of_accepted_events
UNION ALL
SELECT 'dim_traffic_source', count(*), NULL FROM dim_traffic_source_of_accepted_events
