-- with: keyed_events of all_deliveries
SELECT traffic_source_key, source, medium, campaign, channel_group,
       min(event_date) AS first_seen, max(event_date) AS last_seen,
       first(run_id ORDER BY run_order NULLS FIRST) AS added_by_run
FROM keyed_events_of_all_deliveries
GROUP BY ALL
