SELECT event_name, count(*) AS n_records,
       min(event_date) AS first_date, max(event_date) AS last_date
FROM raw_events
WHERE event_name NOT IN ('session_start', 'page_view', 'scroll', 'add_to_cart', 'begin_checkout',
                         'purchase')
GROUP BY ALL
