-- with: stg_events
WITH queries AS (
    SELECT *, split_part(page_location, '#', 1) AS address,
           string_split(substr(address, strpos(address, '?') + 1), '&') AS parameters
    FROM stg_events
    WHERE contains(address, '?')
), tagged AS (
    SELECT source, medium, campaign,
           [nullif(url_decode(replace(substr(
                [p FOR p IN parameters IF split_part(p, '=', 1) = tag][1], length(tag) + 2),
                '+', ' ')), '')
            FOR tag IN ['utm_source', 'utm_medium', 'utm_campaign']] AS tags
    FROM queries
)
SELECT tags[1] AS tag_source, tags[2] AS tag_medium, tags[3] AS tag_campaign, count(*) AS events,
       count(*) FILTER (tags[1] <> source OR tags[2] <> medium OR tags[3] <> campaign)
           AS mismatched,
       count(*) FILTER (source = '(direct)') AS recorded_direct
FROM tagged
WHERE coalesce(tags[1], tags[2], tags[3]) IS NOT NULL
GROUP BY 1, 2, 3
