-- with: parsed_events
-- The raw events without those of visitors who refused consent.
SELECT * FROM raw_events
ANTI JOIN (
    SELECT user_pseudo_id FROM parsed_events
    WHERE json_type(payload, '$.consent.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
      AND try_cast(payload ->> '$.consent.value' AS DOUBLE) = 0
) USING (user_pseudo_id)
