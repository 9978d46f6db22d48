-- with: reportable_sessions
-- Every conversion with each session of its last 720 hours.
SELECT c.user_pseudo_id, c.ga_session_id, c.revenue, t.ga_session_id AS touch_session_id,
       t.source, t.medium, t.campaign, t.channel_group,
       c.session_number - t.session_number AS sessions_back,
       (epoch_us(c.session_start_at) - epoch_us(t.session_start_at)) / 3.6e9 AS hours_back
FROM reportable_sessions c
JOIN reportable_sessions t
  ON t.user_pseudo_id = c.user_pseudo_id AND t.session_number <= c.session_number
 AND t.session_start_at >= c.session_start_at - INTERVAL 720 HOUR
WHERE c.purchases > 0
