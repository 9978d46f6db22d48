-- with: fct_sessions, fct_sessions of backfill_dates
WITH paired AS (
    SELECT earlier, later,
           CASE WHEN earlier.event_count IS NULL THEN 'insert'
                WHEN later.event_count IS NULL THEN 'delete'
                WHEN struct_update(earlier, revenue := 0) IS DISTINCT FROM
                     struct_update(later, revenue := 0)
                  OR abs(earlier.revenue - later.revenue) >= 0.005 THEN 'update'
           END AS change_type
    FROM fct_sessions earlier
    FULL JOIN fct_sessions_of_backfill_dates later
           ON earlier.user_pseudo_id IS NOT DISTINCT FROM later.user_pseudo_id
          AND earlier.ga_session_id IS NOT DISTINCT FROM later.ga_session_id
)
SELECT change_type, unnest(if(change_type = 'delete', earlier, later))
FROM paired
WHERE change_type IS NOT NULL
