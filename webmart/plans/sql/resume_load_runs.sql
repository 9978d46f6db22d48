-- with: compare_reruns
SELECT run_id, load_runs.run_date, if(landed, 'loaded', 'missing') AS status,
       coalesce(old_rows, 0) AS rows_deleted, coalesce(new_rows, 0) AS rows_loaded,
       ((SELECT count(*) FROM raw_events)
        + sum(coalesce(new_rows - old_rows, 0)) OVER (ORDER BY started_at, run_id))::BIGINT
           AS table_rows
FROM load_runs
LEFT JOIN compare_reruns USING (run_id)
