-- with: parsed_events
SELECT event_name, entry.key AS param_key,
       CASE WHEN entry.type = 'VARCHAR' THEN 'string'
            WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(entry.type)
       END AS json_type,
       count(*) AS events, min(event_date) AS first_date, max(event_date) AS last_date
FROM parsed_events, json_each(payload) AS entry
GROUP BY ALL
