-- with: reportable_sessions, stg_events
WITH first_purchases AS (
    SELECT user_pseudo_id, min(event_at) AS bought_at
    FROM stg_events
    WHERE event_name = 'purchase' AND ga_session_id IS NOT NULL
    GROUP BY ALL
), waits AS (
    SELECT arg_min(channel_group, session_number) AS channel_group,
           (epoch_us(bought_at) - epoch_us(min(session_start_at))) / 3.6e9 AS waited,
           sum((session_start_at <= bought_at)::INT) AS sessions
    FROM reportable_sessions
    LEFT JOIN first_purchases USING (user_pseudo_id)
    GROUP BY user_pseudo_id, bought_at
)
SELECT channel_group, count(*) AS visitors, count(waited) AS buyers,
       quantile_cont(waited, 0.5) AS median_hours, quantile_cont(waited, 0.9) AS p90_hours,
       avg(sessions) AS mean_sessions
FROM waits
GROUP BY ALL
