-- with: sessions_with_channel
SELECT channel_group, count(*) AS sessions, sum(is_engaged)::BIGINT AS engaged,
       round(sum(revenue), 2) AS revenue
FROM sessions_with_channel
GROUP BY ALL
