-- with: keyed_events
SELECT window_start, count(*) AS events, count(DISTINCT user_pseudo_id) AS visitors,
       count(*) FILTER (event_name = 'purchase') AS purchases, sum(revenue) AS revenue
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, event_at) - to_minutes(unnest(range(0, 30, 5)))
                  AS window_start
    FROM keyed_events
    WHERE event_at IS NOT NULL
)
GROUP BY ALL
