WITH bursts AS (
    SELECT *, count(*) OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp
                             RANGE 59999999 PRECEDING) AS burst
    FROM (SELECT DISTINCT user_pseudo_id, event_timestamp, event_name FROM raw_events)
    WHERE user_pseudo_id IS NOT NULL AND event_timestamp IS NOT NULL
)
SELECT user_pseudo_id, max(burst) AS peak_events,
       make_timestamp(first(event_timestamp ORDER BY burst DESC, event_timestamp)) AS peak_at,
       count(*) AS events, count(*) / (SELECT count(*) FROM bursts) AS traffic_share
FROM bursts
GROUP BY user_pseudo_id
HAVING peak_events >= 20
