-- The raw events that pass the staging checks.
SELECT * FROM raw_events
WHERE user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL
  AND event_name IN ('session_start', 'page_view', 'scroll', 'add_to_cart', 'begin_checkout',
                     'purchase')
