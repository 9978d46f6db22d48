-- with: stg_events
WITH located AS (
    SELECT *, regexp_extract(page_location, '^[^?#]*') AS page
    FROM stg_events
    WHERE page_location IS NOT NULL
), titles AS (
    SELECT page, first(page_title ORDER BY uses DESC, page_title) AS title
    FROM (SELECT page, page_title, count(*) AS uses FROM located GROUP BY ALL)
    WHERE page_title <> ''
    GROUP BY page
), pages AS (
    SELECT page, if(contains(page, '://'), substr(page, strpos(page, '://') + 3), NULL) AS rest,
           count(DISTINCT page_location) AS url_variants,
           count(*) FILTER (event_name = 'page_view') AS views,
           min(event_date) AS first_seen, max(event_date) AS last_seen
    FROM located
    GROUP BY page
)
SELECT page, if(rest IS NULL, NULL, split_part(rest, '/', 1)) AS host,
       substr(rest, length(host) + 1) AS path, title, url_variants, views, first_seen, last_seen
FROM pages
LEFT JOIN titles USING (page)
