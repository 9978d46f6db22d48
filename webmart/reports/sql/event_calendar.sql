SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE AS day,
       min(event_date) AS first_day
FROM raw_events
