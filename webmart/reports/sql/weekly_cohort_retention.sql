-- with: keyed_events
WITH weekly AS (
    SELECT user_pseudo_id, revenue, date_trunc('week', event_date)::DATE AS monday,
           min(monday) OVER (PARTITION BY user_pseudo_id) AS cohort_week,
           max(monday) OVER () AS last_monday
    FROM keyed_events
    QUALIFY user_pseudo_id IS NOT NULL
), offsets AS (
    SELECT *, unnest(generate_series(0, (last_monday - cohort_week) // 7))::INT AS week_offset
    FROM weekly
)
SELECT cohort_week, week_offset, count(DISTINCT user_pseudo_id) AS cohort_size,
       count(DISTINCT user_pseudo_id) FILTER (monday = cohort_week + 7 * week_offset)
           AS active_visitors,
       active_visitors / cohort_size AS retention,
       sum(revenue) FILTER (monday <= cohort_week + 7 * week_offset) AS cumulative_revenue
FROM offsets
GROUP BY cohort_week, week_offset
