-- with: fct_events
SELECT *, count(*) OVER (PARTITION BY event_key) AS copies
FROM fct_events
WHERE event_key IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY event_key
    ORDER BY event_date, page_location, page_title, event_value, currency, traffic_source_key)
