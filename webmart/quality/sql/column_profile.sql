SELECT event_date, column_name, count(*) AS row_count, count(*) - count(cell) AS nulls,
       count(*) FILTER (cell = '') AS empties, count(DISTINCT cell) AS distinct_values,
       max(uses) AS top_count, max(length(cell)) AS max_length
FROM (
    SELECT *, count(cell) OVER (PARTITION BY event_date, column_name, cell) AS uses
    FROM (SELECT event_date, COLUMNS(* EXCLUDE (event_date))::VARCHAR FROM raw_events)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (event_date))))
)
GROUP BY ALL
