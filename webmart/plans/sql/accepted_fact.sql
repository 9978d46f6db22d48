-- with: fct_events of accepted_events
SELECT * FROM fct_events_of_accepted_events
