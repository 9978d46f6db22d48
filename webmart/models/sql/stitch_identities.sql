-- with: parsed_events
WITH RECURSIVE links AS (
    SELECT DISTINCT user_pseudo_id AS visitor, nullif(payload ->> 'account_id', '') AS account
    FROM parsed_events
    WHERE user_pseudo_id <> ''
), reachable (visitor, other) AS (
    SELECT visitor, visitor FROM links
    UNION
    SELECT reachable.visitor, far.visitor
    FROM reachable
    JOIN links near ON near.visitor = reachable.other
    JOIN links far ON far.account = near.account
)
SELECT reachable.visitor AS user_pseudo_id, min(other) AS person_id,
       count(DISTINCT other) AS visitors, count(DISTINCT account) AS accounts
FROM reachable
JOIN links ON links.visitor = other
GROUP BY ALL
