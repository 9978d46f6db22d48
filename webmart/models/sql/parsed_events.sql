-- Raw events with their payload as JSON, null unless it is one whole object.
SELECT *,
       if(json_valid(event_params) AND regexp_matches(event_params, '^\s*\{'),
          try_cast(event_params AS JSON), NULL) AS payload
FROM raw_events
