-- with: daily_channel_totals, daily_channel_totals of backfill_dates
SELECT session_date, channel_group,
       coalesce(b.sessions, 0) AS sessions_before, coalesce(a.sessions, 0) AS sessions_after,
       coalesce(b.engaged, 0) AS engaged_before, coalesce(a.engaged, 0) AS engaged_after,
       round(coalesce(b.revenue, 0), 2) AS revenue_before,
       round(coalesce(a.revenue, 0), 2) AS revenue_after
FROM daily_channel_totals b
FULL JOIN daily_channel_totals_of_backfill_dates a USING (session_date, channel_group)
WHERE sessions_before <> sessions_after OR engaged_before <> engaged_after
   OR revenue_before <> revenue_after
