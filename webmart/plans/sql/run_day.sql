-- with: accepted_report of newest_day_loaded
SELECT * FROM accepted_report_of_newest_day_loaded
