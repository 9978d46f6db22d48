-- with: daily_channel_totals
WITH calendar AS (
    SELECT unnest(generate_series(min(session_date), max(session_date), INTERVAL 1 DAY))::DATE
               AS session_date,
           list(DISTINCT channel_group) AS channels
    FROM daily_channel_totals
), days AS (
    SELECT channel_group, session_date, coalesce(sessions, 0) AS sessions,
           coalesce(engaged, 0) AS engaged, coalesce(revenue, 0) AS revenue
    FROM (SELECT unnest(channels) AS channel_group, session_date FROM calendar)
    LEFT JOIN daily_channel_totals USING (channel_group, session_date)
)
SELECT *, (sum(sessions) OVER seven_days)::BIGINT AS sessions_7d,
       sum(revenue) OVER seven_days AS revenue_7d,
       sessions / nullif(lag(sessions, 7) OVER in_order, 0) AS week_ratio
FROM days
WINDOW in_order AS (PARTITION BY channel_group ORDER BY session_date),
       seven_days AS (PARTITION BY channel_group ORDER BY session_date ROWS 6 PRECEDING)
