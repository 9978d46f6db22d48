-- with: build_checks of newest_day_loaded, build_checks of raw_history
SELECT model, column_name, check_name, earlier.failures AS failures_before, later.failures,
       CASE WHEN later.failures = 0 THEN 'pass'
            WHEN later.failures > earlier.failures THEN 'worse'
            ELSE 'fail' END AS status
FROM build_checks_of_raw_history earlier
JOIN build_checks_of_newest_day_loaded later USING (model, column_name, check_name)
