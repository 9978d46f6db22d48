-- with: reportable_sessions
SELECT channel_group,
       (row_number() OVER (PARTITION BY channel_group ORDER BY count(*) DESC, page))::INT
           AS position,
       page, count(*) AS sessions,
       count(*) / sum(count(*)) OVER (PARTITION BY channel_group) AS channel_share,
       avg((is_engaged IS DISTINCT FROM 1)::INT) AS bounce_rate, sum(revenue) AS revenue
FROM (SELECT *, regexp_extract(landing_page, '^[^?#]*') AS page FROM reportable_sessions)
WHERE page IS NOT NULL
GROUP BY channel_group, page
QUALIFY position <= 10
