-- with: accepted_report of backfill_dates
SELECT * FROM accepted_report_of_backfill_dates
