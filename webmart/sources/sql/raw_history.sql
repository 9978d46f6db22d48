SELECT * EXCLUDE (event_date), event_date FROM raw_events
