-- with: dedupe_events
WITH purchases AS (FROM dedupe_events WHERE event_name = 'purchase'),
     on_products AS (
         SELECT *, regexp_extract(page_location, '^[^?#]*') AS page,
                greatest(event_value, 0) AS weight,
                (SELECT arg_min(p.event_key, p.event_at) FROM purchases p
                 WHERE e.event_name = 'add_to_cart' AND p.user_pseudo_id = e.user_pseudo_id
                   AND p.ga_session_id = e.ga_session_id AND p.event_at >= e.event_at) AS bought_by
         FROM dedupe_events e
         WHERE event_name IN ('page_view', 'add_to_cart') AND contains(page, '/goods/')),
     shared AS (
         SELECT *, coalesce(weight / nullif(sum(weight) OVER cart, 0), 1 / count(*) OVER cart)
                   * (SELECT event_value FROM purchases WHERE event_key = bought_by) AS earned
         FROM on_products
         WINDOW cart AS (PARTITION BY bought_by))
SELECT page, count(*) FILTER (event_name = 'page_view') AS views,
       count(*) FILTER (event_name = 'add_to_cart') AS additions, count(bought_by) AS bought,
       coalesce(sum(earned), 0) AS revenue
FROM shared
GROUP BY page
UNION ALL
SELECT '(unassigned)', 0, 0, 0, coalesce(sum(event_value), 0)
FROM purchases ANTI JOIN on_products ON purchases.event_key = bought_by
