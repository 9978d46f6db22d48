-- with: reportable_sessions, stg_events
WITH RECURSIVE steps (step, event_name) AS (
    VALUES (1, 'page_view'), (2, 'add_to_cart'), (3, 'begin_checkout'), (4, 'purchase')
), reached AS (
    SELECT user_pseudo_id, ga_session_id, channel_group, 0 AS done, session_start_at AS since
    FROM reportable_sessions
    UNION ALL
    SELECT user_pseudo_id, ga_session_id, channel_group, step, min(event_at)
    FROM reached
    JOIN steps ON step = done + 1
    JOIN stg_events USING (user_pseudo_id, ga_session_id, event_name)
    WHERE event_at >= since
    GROUP BY ALL
)
SELECT channel_group, step, event_name, count(*) FILTER (done = step) AS sessions,
       sessions / nullif(count(*) FILTER (done = step - 1), 0) AS step_rate
FROM reached
JOIN steps ON done <= step
GROUP BY channel_group, step, event_name
