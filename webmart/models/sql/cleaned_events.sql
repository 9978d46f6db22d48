-- with: parsed_events
SELECT *, make_timestamp(event_timestamp) AS event_at,
       if(traffic_source_source <> '', traffic_source_source, '(direct)') AS source,
       if(traffic_source_medium <> '', traffic_source_medium, '(none)') AS medium,
       if(traffic_source_campaign <> '', traffic_source_campaign, '(not set)') AS campaign,
       payload ->> 'page_location' AS page_location,
       payload ->> 'page_title' AS page_title,
       if(regexp_full_match(payload ->> 'value', '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*'),
          try_cast(payload ->> 'value' AS DOUBLE), NULL) AS event_value,
       payload ->> 'currency' AS currency
FROM parsed_events
