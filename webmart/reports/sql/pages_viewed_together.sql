-- with: page_views
WITH viewed AS (
    SELECT *, count(*) OVER (PARTITION BY page) AS sessions,
           count(DISTINCT (user_pseudo_id, ga_session_id)) OVER () AS all_sessions
    FROM (SELECT DISTINCT user_pseudo_id, ga_session_id, page FROM page_views)
)
SELECT a.page,
       (row_number() OVER (PARTITION BY a.page ORDER BY count(*) DESC, b.page))::INT AS position,
       b.page AS other_page, count(*) AS together,
       count(*) * a.all_sessions / (a.sessions * b.sessions) AS lift
FROM viewed a
JOIN viewed b USING (user_pseudo_id, ga_session_id)
WHERE a.page <> b.page
GROUP BY a.page, b.page, a.sessions, b.sessions, a.all_sessions
QUALIFY position <= 5
