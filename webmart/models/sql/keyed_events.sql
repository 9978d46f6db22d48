-- with: cleaned_events
SELECT *,
       md5(format('{}-{}-{}-{}', user_pseudo_id, ga_session_id, event_timestamp, event_name))
           AS event_key,
       md5(format('{}-{}', user_pseudo_id, ga_session_id)) AS session_key,
       md5(format('{}-{}-{}', source, medium, campaign)) AS traffic_source_key,
       coalesce(MAP {'cpc': 'paid search', 'ppc': 'paid search', 'paid': 'paid search',
                     'organic': 'organic search', 'email': 'email', 'social': 'social'}[medium],
                if(source = '(direct)', 'direct', 'other')) AS channel_group,
       if(event_name = 'purchase', coalesce(event_value, 0), 0) AS revenue
FROM cleaned_events
