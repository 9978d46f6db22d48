-- with: conversion_touches
SELECT user_pseudo_id, ga_session_id, revenue, touch_session_id AS credited_session_id,
       source, medium, campaign, channel_group
FROM conversion_touches
QUALIFY 1 = row_number() OVER (
    PARTITION BY user_pseudo_id, ga_session_id ORDER BY channel_group = 'direct', sessions_back)
