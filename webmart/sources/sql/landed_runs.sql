SELECT run_id, run_date,
       row_number() OVER (ORDER BY started_at, run_id) AS run_order,
       lead(run_id) OVER (ORDER BY started_at, run_id) IS NULL AS is_latest,
       lag(run_id) OVER same_date AS previous_run_id,
       lead(run_id) OVER same_date IS NULL AS in_force
FROM load_runs
WHERE landed
WINDOW same_date AS (PARTITION BY run_date ORDER BY started_at, run_id)
