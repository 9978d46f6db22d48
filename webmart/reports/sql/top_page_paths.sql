-- with: page_views, fct_sessions
WITH paths AS (
    SELECT DISTINCT user_pseudo_id, ga_session_id, page AS page_1,
           lead(page) OVER session AS page_2, lead(page, 2) OVER session AS page_3
    FROM page_views
    WHERE page IS DISTINCT FROM previous_page
    WINDOW session AS (PARTITION BY user_pseudo_id, ga_session_id ORDER BY event_timestamp, page)
)
SELECT (row_number() OVER (ORDER BY count(*) DESC, page_1, page_2, page_3))::INT AS position,
       page_1, page_2, page_3, count(*) AS sessions,
       count(*) FILTER (purchases > 0) AS converting_sessions
FROM paths
JOIN fct_sessions USING (user_pseudo_id, ga_session_id)
WHERE page_3 IS NOT NULL
GROUP BY page_1, page_2, page_3
QUALIFY position <= 100
