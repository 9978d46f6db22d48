-- with: channel_report of accepted_events
SELECT * FROM channel_report_of_accepted_events
