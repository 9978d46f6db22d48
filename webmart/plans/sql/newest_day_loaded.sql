-- with: backfill_dates, raw_history, landed_runs
WITH newest AS (SELECT run_date FROM landed_runs ORDER BY run_date DESC LIMIT 1)
SELECT * FROM raw_history WHERE event_date NOT IN (FROM newest)
UNION ALL
SELECT * FROM backfill_dates WHERE event_date IN (FROM newest)
