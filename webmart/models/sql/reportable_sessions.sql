-- with: wide_sessions
SELECT *,
       row_number() OVER (PARTITION BY user_pseudo_id ORDER BY session_start_at, ga_session_id)
           AS session_number
FROM wide_sessions
WHERE session_key IS NOT NULL AND session_start_at IS NOT NULL
