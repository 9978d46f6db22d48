-- with: landed_runs
WITH new_copy AS (
    SELECT run_id, landing_events.* EXCLUDE (run_id) FROM landing_events
), old_copy AS (
    SELECT runs.run_id, new_copy.* EXCLUDE (run_id)
    FROM landed_runs runs JOIN new_copy ON new_copy.run_id = previous_run_id
    UNION ALL BY NAME
    SELECT run_id, raw_events.* EXCLUDE (event_date)
    FROM landed_runs JOIN raw_events ON event_date = run_date AND previous_run_id IS NULL
), added AS (FROM new_copy EXCEPT ALL FROM old_copy),
   removed AS (FROM old_copy EXCEPT ALL FROM new_copy)
SELECT *, rows_added = 0 AND rows_removed = 0 AS identical
FROM (
    SELECT run_id, run_date,
           (SELECT count(*) FROM old_copy WHERE run_id = runs.run_id) AS old_rows,
           (SELECT count(*) FROM new_copy WHERE run_id = runs.run_id) AS new_rows,
           (SELECT count(*) FROM added WHERE run_id = runs.run_id) AS rows_added,
           (SELECT count(*) FROM removed WHERE run_id = runs.run_id) AS rows_removed
    FROM landed_runs runs
)
