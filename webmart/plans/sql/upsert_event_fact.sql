-- with: keyed_events of all_deliveries
SELECT event_key, session_key, traffic_source_key, event_date, event_at, event_name,
       user_pseudo_id, ga_session_id, page_location, page_title, event_value, currency,
       run_id AS last_run_id
FROM keyed_events_of_all_deliveries
WHERE event_key IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY event_key
    ORDER BY run_order DESC NULLS LAST,
             event_date, page_location, page_title, event_value, currency, traffic_source_key)
