-- with: backfill_dates, landed_runs
SELECT day AS event_date,
       (SELECT run_id FROM landed_runs WHERE in_force AND run_date = day) AS run_id,
       count(event_date) AS row_count, count(DISTINCT user_pseudo_id) AS visitors
FROM (SELECT event_date AS day FROM raw_events UNION SELECT run_date FROM landed_runs)
LEFT JOIN backfill_dates ON event_date = day
GROUP BY day
