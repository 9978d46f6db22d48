-- with: land_events, landed_runs
SELECT day AS event_date,
       (SELECT count(*) FROM raw_events WHERE event_date = day) AS rows_before,
       (SELECT count(*) FROM land_events WHERE event_date = day) AS rows_after,
       (SELECT max(event_timestamp) FROM land_events WHERE event_date = day) AS last_timestamp,
       day IN (SELECT run_date FROM landed_runs WHERE is_latest) AS reloaded
FROM (SELECT event_date AS day FROM raw_events
      UNION SELECT run_date FROM landed_runs WHERE is_latest)
