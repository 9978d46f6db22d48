-- with: visit_events
SELECT user_pseudo_id, visit_number, min(event_at) AS started_at, max(event_at) AS ended_at,
       count(*) AS events, count(DISTINCT ga_session_id) AS tracker_sessions,
       count(*) - count(ga_session_id) AS untracked_events
FROM visit_events
GROUP BY ALL
