-- with: reportable_sessions
SELECT (3 - bit_count(grouping(channel_group, source, campaign)))::INT AS level,
       channel_group, source, medium, campaign, count(*) AS sessions,
       count(DISTINCT user_pseudo_id) AS visitors, count(*) FILTER (purchases > 0) AS conversions,
       sum(revenue) AS revenue
FROM reportable_sessions
GROUP BY ROLLUP (channel_group, (source, medium), campaign)
HAVING count(*) > 0
