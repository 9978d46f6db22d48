-- with: assign_weighted, keyed_events
WITH totals AS (
    SELECT arm_id, split_arms.split_name, split_arms.arm_name,
           count(DISTINCT user_pseudo_id) AS visitors,
           count(DISTINCT user_pseudo_id) FILTER (event_name = 'purchase') AS buyers,
           buyers / nullif(visitors, 0) AS conversion_rate,
           sum(revenue) / nullif(visitors, 0) AS revenue_per_visitor
    FROM split_arms
    LEFT JOIN (FROM assign_weighted JOIN keyed_events USING (user_pseudo_id)) USING (arm_id)
    WHERE weight > 0
    GROUP BY 1, 2, 3
), compared AS (
    SELECT arm, control, (arm.buyers + control.buyers) / (arm.visitors + control.visitors) AS pooled
    FROM totals arm
    JOIN totals control USING (split_name)
    QUALIFY control.arm_id = min(control.arm_id) OVER (PARTITION BY arm.arm_id)
)
SELECT unnest(arm),
       if(arm.arm_id <> control.arm_id AND pooled > 0 AND pooled < 1,
          (arm.conversion_rate - control.conversion_rate)
              / sqrt(pooled * (1 - pooled) * (1 / arm.visitors + 1 / control.visitors)),
          NULL) AS z_score
FROM compared
