-- with: keyed_events
WITH dated AS (
    SELECT *, min(event_date) OVER (PARTITION BY user_pseudo_id, ga_session_id) AS session_date
    FROM keyed_events
), filed AS (
    SELECT event_date, count(*) AS events, sum(revenue) AS event_revenue,
           count(*) FILTER (session_date < event_date) AS carried_in
    FROM dated GROUP BY ALL
), booked AS (
    SELECT session_date, count(*) AS session_events, sum(revenue) AS session_revenue,
           count(*) FILTER (session_date < event_date) AS carried_out
    FROM dated GROUP BY ALL
)
SELECT event_date, events, event_revenue, coalesce(session_events, 0) AS session_events,
       coalesce(session_revenue, 0) AS session_revenue, carried_in,
       coalesce(carried_out, 0) AS carried_out
FROM filed
LEFT JOIN booked ON session_date = event_date
