-- with: mart_summary of accepted_events
SELECT * FROM mart_summary_of_accepted_events
UNION ALL
SELECT 'quarantine', count(*) - (SELECT count(*) FROM accepted_events), NULL, 0 FROM raw_events
