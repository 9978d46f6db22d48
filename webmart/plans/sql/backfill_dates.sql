-- with: raw_history, landed_runs
SELECT * FROM raw_history WHERE event_date NOT IN (SELECT run_date FROM landed_runs)
UNION ALL BY NAME
SELECT landing_events.* EXCLUDE (run_id), run_date AS event_date
FROM landing_events
JOIN landed_runs USING (run_id)
WHERE in_force
