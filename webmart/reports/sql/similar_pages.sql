-- with: page_views
WITH viewed AS (
    SELECT *, count(*) OVER (PARTITION BY page) AS audience
    FROM (SELECT DISTINCT user_pseudo_id, page FROM page_views)
    QUALIFY audience >= 5
)
SELECT a.page AS page_a, b.page AS page_b, count(*) AS shared_visitors,
       count(*) / (a.audience + b.audience - count(*)) AS similarity
FROM viewed a
JOIN viewed b USING (user_pseudo_id)
WHERE a.page < b.page
GROUP BY a.page, b.page, a.audience, b.audience
HAVING similarity >= 0.25
