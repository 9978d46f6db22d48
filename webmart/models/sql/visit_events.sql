-- with: keyed_events
-- Timed events with the number of their visit.
SELECT *,
       count(*) FILTER (opens) OVER (PARTITION BY user_pseudo_id ORDER BY event_at) AS visit_number
FROM (
    SELECT *,
           coalesce(event_at > INTERVAL 30 MINUTE
                    + lag(event_at) OVER (PARTITION BY user_pseudo_id ORDER BY event_at),
                    true) AS opens
    FROM keyed_events
    WHERE user_pseudo_id IS NOT NULL AND event_at IS NOT NULL
)
