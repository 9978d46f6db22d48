-- with: delivered_events
SELECT * FROM raw_events UNION ALL BY NAME SELECT * FROM delivered_events
