-- with: reportable_sessions
SELECT user_pseudo_id, session_start_at AS first_seen_at,
       max(session_end_at) OVER visitor AS last_seen_at,
       source, medium, campaign, channel_group,
       count(*) OVER visitor AS sessions,
       count(*) FILTER (is_engaged = 1) OVER visitor AS engaged,
       count(DISTINCT session_date) OVER visitor AS active_days,
       (sum(purchases) OVER visitor)::BIGINT AS purchases,
       sum(revenue) OVER visitor AS revenue
FROM reportable_sessions
WINDOW visitor AS (PARTITION BY user_pseudo_id)
QUALIFY session_number = 1
