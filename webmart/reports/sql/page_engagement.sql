-- with: page_views
SELECT page, count(*) AS views, count(DISTINCT user_pseudo_id) AS visitors,
       count(*) - count(previous_page) AS entrances, count(*) - count(next_page) AS exits,
       avg(micros_spent / 1e6) AS mean_seconds
FROM page_views
GROUP BY ALL
