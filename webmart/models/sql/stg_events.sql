-- with: cleaned_events
SELECT event_date, event_timestamp, event_at, event_name, user_pseudo_id, ga_session_id,
       session_engaged, device_category, operating_system, browser, country,
       source, medium, campaign, page_location, page_title, event_value, currency
FROM cleaned_events
