-- with: landed_runs
SELECT * EXCLUDE (run_date), run_date AS event_date
FROM landing_events
JOIN landed_runs USING (run_id)
