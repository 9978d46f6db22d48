-- with: reportable_sessions
SELECT session_date, channel_group, count(*) AS sessions,
       count(*) FILTER (is_engaged = 1) AS engaged, sum(revenue) AS revenue
FROM reportable_sessions
GROUP BY ALL
