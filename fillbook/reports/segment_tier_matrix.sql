-- uses: user_attributes, customer_mart, risk_mart
WITH graded AS (
    SELECT user_id, u.risk_profile, max(total_notional) AS notional, max(risk_score) AS score,
           arg_min(customer_segment, list_position(['whale', 'high_value', 'active', 'light'], customer_segment))
               AS segment,
           arg_min(risk_tier, list_position(['critical', 'elevated', 'moderate', 'low'], risk_tier)) AS tier
    FROM user_attributes u LEFT JOIN customer_mart USING (user_id) LEFT JOIN risk_mart USING (user_id)
    GROUP BY ALL
)
SELECT risk_profile, coalesce(segment, 'none') AS customer_segment, coalesce(tier, 'none') AS risk_tier,
       count(*) AS customers, coalesce(sum(notional), 0) AS total_notional, avg(score) AS avg_risk_score
FROM graded
GROUP BY ALL
