-- with: accepted_fact of backfill_dates, accepted_fact of raw_history
-- with: fct_sessions of accepted_events
WITH staged AS (FROM accepted_fact_of_backfill_dates),
     fact AS (FROM accepted_fact_of_raw_history),
     differing AS (
         (FROM staged EXCEPT ALL FROM fact) UNION ALL (FROM fact EXCEPT ALL FROM staged))
SELECT day AS event_date,
       (SELECT count(*) FROM backfill_dates WHERE event_date = day) AS raw_rows,
       (SELECT count(*) FROM staged WHERE event_date = day) AS staged_rows,
       (SELECT count(*) FROM fact WHERE event_date = day) AS fact_rows,
       (SELECT count(*) FROM fct_sessions_of_accepted_events WHERE session_date = day) AS sessions,
       (SELECT coalesce(sum(event_value), 0) FROM staged
        WHERE event_date = day AND event_name = 'purchase') AS staged_revenue,
       (SELECT coalesce(sum(event_value), 0) FROM fact
        WHERE event_date = day AND event_name = 'purchase') AS fact_revenue,
       day IN (SELECT event_date FROM differing) AS stale
FROM (SELECT event_date AS day FROM raw_events UNION SELECT event_date FROM backfill_dates)
