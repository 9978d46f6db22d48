-- with: dim_traffic_source, keyed_events of delivered_events
SELECT run_id, event_date, event_key, traffic_source_key, source, medium, campaign
FROM keyed_events_of_delivered_events
ANTI JOIN dim_traffic_source USING (traffic_source_key)
