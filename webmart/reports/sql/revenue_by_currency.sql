-- with: stg_events
SELECT event_date, coalesce(nullif(upper(trim(currency, ' ')), ''), '(not set)') AS currency,
       count(*) AS purchases, count(*) - count(event_value) AS unvalued,
       coalesce(sum(event_value), 0) AS revenue, median(event_value) AS median_value
FROM stg_events
WHERE event_name = 'purchase'
GROUP BY 1, 2
