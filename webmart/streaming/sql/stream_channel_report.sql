-- with: daily_channel_totals
SELECT * REPLACE (round(revenue, 2) AS revenue) FROM daily_channel_totals
