-- with: stg_events
SELECT *,
       if((last_added_at + INTERVAL 24 HOUR)::DATE > (SELECT max(event_date) FROM stg_events),
          'open', 'abandoned') AS status
FROM (
    SELECT user_pseudo_id, ga_session_id, max(event_at) AS last_added_at, count(*) AS additions,
           coalesce(sum(event_value), 0) AS cart_value
    FROM stg_events
    WHERE event_name = 'add_to_cart' AND user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL
      AND event_at IS NOT NULL
    GROUP BY ALL
) carts
WHERE NOT EXISTS (
    FROM stg_events
    WHERE user_pseudo_id = carts.user_pseudo_id AND event_name = 'purchase'
      AND event_at BETWEEN last_added_at AND last_added_at + INTERVAL 24 HOUR
)
