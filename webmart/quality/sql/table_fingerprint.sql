WITH texts AS (
    SELECT event_date, COLUMNS(* EXCLUDE (event_date))::VARCHAR FROM raw_events
), encoded AS (
    SELECT event_date,
           array_to_string([coalesce(length(cell) || ':' || cell, 'N') FOR cell IN cells], '')
               AS line
    FROM (SELECT event_date, [*COLUMNS(* EXCLUDE (event_date))] AS cells FROM texts)
)
SELECT event_date, count(*) AS row_count,
       sum(('0x' || left(md5(line), 15))::BIGINT)::VARCHAR AS fingerprint
FROM encoded
GROUP BY ALL
