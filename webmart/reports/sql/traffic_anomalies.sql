-- with: event_calendar, stg_events
WITH hourly AS (
    SELECT date_trunc('hour', event_at) AS counted_hour, count(DISTINCT user_pseudo_id) AS seen
    FROM stg_events GROUP BY ALL
), judged AS (
    SELECT day + to_hours(unnest(range(24))) AS hour_start
    FROM event_calendar WHERE day >= first_day + 21
), compared AS (
    SELECT hour_start, max(coalesce(seen, 0)) FILTER (days_back = 0) AS visitors,
           (median(coalesce(seen, 0)) FILTER (days_back > 0))::BIGINT AS baseline
    FROM (SELECT hour_start, unnest([0, 7, 14, 21]) AS days_back FROM judged)
    LEFT JOIN hourly ON counted_hour = hour_start - to_days(days_back)
    GROUP BY hour_start
)
SELECT *,
       if(2 * abs(visitors - baseline) > baseline
          AND pow(visitors - baseline, 2) > 9 * greatest(baseline, 1),
          if(visitors > baseline, 'spike', 'drop'), 'normal') AS verdict
FROM compared
