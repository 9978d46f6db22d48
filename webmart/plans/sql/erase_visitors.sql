-- with: holdings of raw_history, holdings of consenting_events
SELECT table_name, earlier.n_rows AS rows_before, later.n_rows AS rows_after,
       earlier.visitors AS visitors_before, later.visitors AS visitors_after
FROM holdings_of_raw_history earlier
JOIN holdings_of_consenting_events later USING (table_name)
