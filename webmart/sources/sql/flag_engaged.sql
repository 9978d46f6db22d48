SELECT hit_id, user_pseudo_id, ga_session_id, event_name,
       if(user_pseudo_id IS NULL OR ga_session_id IS NULL, NULL,
          count(*) FILTER (event_name <> 'session_start')
              OVER (PARTITION BY user_pseudo_id, ga_session_id) >= 2)::BIGINT AS session_engaged
FROM (SELECT DISTINCT * FROM tracker_hits)
