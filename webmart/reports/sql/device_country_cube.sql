-- with: reportable_sessions
SELECT grouping(channel_group, device_category, country)::INT AS totalled,
       channel_group, device_category, country, count(*) AS sessions,
       count(*) FILTER (is_engaged = 1) AS engaged, sum(revenue) AS revenue
FROM reportable_sessions
GROUP BY CUBE (channel_group, device_category, country)
HAVING count(*) > 0
