-- with: visit_events
SELECT user_pseudo_id, min(event_at) AS started_at, max(event_at) AS ended_at,
       count(*) AS events, sum(revenue) AS revenue
FROM visit_events
GROUP BY user_pseudo_id, visit_number
