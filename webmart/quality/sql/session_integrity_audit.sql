-- with: stg_events
SELECT user_pseudo_id, ga_session_id,
       count(*) FILTER (event_name = 'session_start') AS starts,
       coalesce(min(event_at) < min(event_at) FILTER (event_name = 'session_start'), false)
           AS late_start,
       count(DISTINCT (source, medium, campaign)) AS triples,
       max(session_engaged) IS DISTINCT FROM
           (count(*) FILTER (event_name <> 'session_start') >= 2)::INT AS wrong_flag
FROM stg_events
WHERE user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL
GROUP BY user_pseudo_id, ga_session_id
HAVING starts <> 1 OR late_start OR triples > 1 OR wrong_flag
