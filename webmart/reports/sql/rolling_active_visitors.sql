-- with: event_calendar
WITH active AS (
    SELECT DISTINCT user_pseudo_id, event_date AS active_on,
           min(event_date) OVER (PARTITION BY user_pseudo_id) AS first_on
    FROM raw_events
)
SELECT day AS event_date,
       count(DISTINCT user_pseudo_id) FILTER (active_on = day) AS active_1d,
       count(DISTINCT user_pseudo_id) FILTER (active_on > day - 7) AS active_7d,
       count(DISTINCT user_pseudo_id) AS active_28d,
       count(DISTINCT user_pseudo_id) FILTER (first_on = day) AS new_visitors,
       active_1d / nullif(active_28d, 0) AS stickiness
FROM event_calendar
LEFT JOIN active ON active_on BETWEEN day - 27 AND day
GROUP BY day
