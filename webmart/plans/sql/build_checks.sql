-- with: check_suite of accepted_events, check_suite
-- Staging is checked over all raw rows, the marts over the accepted ones.
SELECT * FROM check_suite WHERE model = 'stg_events'
UNION ALL
SELECT * FROM check_suite_of_accepted_events WHERE model <> 'stg_events'
