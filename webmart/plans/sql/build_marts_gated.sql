-- with: check_suite, mart_summary
SELECT model, node, if(skipped, 'skipped', outcome) AS status, if(skipped, NULL, counted) AS n
FROM (
    SELECT *, model <> 'stg_events'
              AND EXISTS (FROM check_suite WHERE model = 'stg_events' AND failures > 0) AS skipped
    FROM (
        SELECT table_name AS model, 'build' AS node, 'built' AS outcome, row_count AS counted
        FROM mart_summary
        UNION ALL
        SELECT model, column_name || ':' || check_name, if(failures > 0, 'fail', 'pass'), failures
        FROM check_suite
    )
)
