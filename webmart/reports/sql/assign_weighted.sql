WITH arms AS (
    SELECT *, sum(weight) OVER (PARTITION BY split_name ORDER BY arm_id) AS reached,
           sum(weight) OVER (PARTITION BY split_name) AS total
    FROM split_arms
    WHERE weight > 0
)
SELECT split_name, user_pseudo_id, min(arm_id) AS arm_id, arg_min(arm_name, arm_id) AS arm_name
FROM (SELECT DISTINCT user_pseudo_id FROM raw_events)
JOIN arms
  ON reached * 4294967296
     > ('0x' || left(md5(split_name || '-' || user_pseudo_id), 8))::BIGINT * total
GROUP BY ALL
