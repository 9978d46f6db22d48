SELECT occurred_date, lag_days, count(*) AS events,
       count(*) FILTER (event_name = 'purchase') AS purchases, complete_share
FROM (
    SELECT event_name, make_timestamp(event_timestamp)::DATE AS occurred_date,
           (event_date - occurred_date)::INT AS lag_days,
           cume_dist() OVER (PARTITION BY occurred_date ORDER BY event_date) AS complete_share
    FROM raw_events
    WHERE event_timestamp IS NOT NULL
)
GROUP BY ALL
