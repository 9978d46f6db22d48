-- with: stg_events
SELECT c.user_pseudo_id, c.ga_session_id, c.event_at AS checkout_at, min(p.event_at) AS purchase_at,
       min(p.event_timestamp - c.event_timestamp) / 1e6 AS wait_seconds
FROM stg_events c
LEFT JOIN (FROM stg_events WHERE event_name = 'purchase') p
       ON p.user_pseudo_id = c.user_pseudo_id AND p.ga_session_id = c.ga_session_id
      AND p.event_at BETWEEN c.event_at AND c.event_at + INTERVAL 30 MINUTE
WHERE c.event_name = 'begin_checkout' AND c.user_pseudo_id IS NOT NULL
  AND c.ga_session_id IS NOT NULL AND c.event_at IS NOT NULL
GROUP BY ALL
