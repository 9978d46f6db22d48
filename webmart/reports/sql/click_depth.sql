-- with: page_views, page_transitions
WITH RECURSIVE depths (page, depth, via_page) USING KEY (page) AS (
    SELECT DISTINCT page, 0, NULL::VARCHAR
    FROM page_views
    WHERE regexp_full_match(page, 'https?://[^/]*/')
    UNION ALL
    SELECT to_page, min(depth) + 1, min(from_page)
    FROM depths
    JOIN page_transitions ON from_page = page
    WHERE to_page NOT IN (SELECT page FROM recurring.depths)
    GROUP BY to_page
)
SELECT * FROM (SELECT DISTINCT page FROM page_views) LEFT JOIN depths USING (page)
