-- with: accepted_events, check_accepted_values
SELECT event_date, coalesce(passed, 0) AS accepted, count(*) - accepted AS rejected,
       count(*) - count(user_pseudo_id) AS null_user,
       count(*) - count(ga_session_id) AS null_session,
       count(*) - count(event_name) AS null_name, count(n_records) AS unknown_name
FROM raw_events
LEFT JOIN check_accepted_values USING (event_name)
LEFT JOIN (SELECT event_date, count(*) AS passed FROM accepted_events GROUP BY ALL)
    USING (event_date)
GROUP BY event_date, passed
