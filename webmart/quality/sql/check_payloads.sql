-- with: cleaned_events
SELECT event_date, event_timestamp, event_name, user_pseudo_id, ga_session_id,
       CASE WHEN coalesce(event_params, '') = '' THEN 'missing'
            WHEN payload IS NULL THEN 'malformed'
            WHEN coalesce(page_location, '') = '' THEN 'no_page'
            WHEN event_name IS DISTINCT FROM 'purchase' THEN NULL
            WHEN (payload ->> 'value') IS NULL THEN 'no_value'
            WHEN event_value IS NULL THEN 'bad_value'
            WHEN coalesce(currency, '') = '' THEN 'no_currency'
       END AS problem,
       event_params
FROM cleaned_events
WHERE problem IS NOT NULL
