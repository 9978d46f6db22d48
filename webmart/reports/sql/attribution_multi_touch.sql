-- with: conversion_touches
WITH credits AS (
    SELECT channel_group, revenue,
           [(sessions_back = max(sessions_back) OVER one)::DOUBLE,
            (sessions_back = 0)::DOUBLE,
            1 / count(*) OVER one,
            pow(0.5, hours_back / 168) / sum(pow(0.5, hours_back / 168)) OVER one] AS shares
    FROM conversion_touches
    WINDOW one AS (PARTITION BY user_pseudo_id, ga_session_id)
)
SELECT model, channel_group, sum(credit) AS conversions, sum(credit * revenue) AS revenue
FROM (
    SELECT *, unnest(['first', 'last', 'linear', 'time_decay']) AS model, unnest(shares) AS credit
    FROM credits
)
GROUP BY ALL
