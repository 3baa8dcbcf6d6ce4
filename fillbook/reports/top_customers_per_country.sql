-- uses: customer_mart
SELECT country,
       (row_number() OVER (PARTITION BY country ORDER BY total_notional DESC, user_id, customer_segment, total_trades))
           ::INTEGER AS country_position,
       user_id, customer_segment, total_trades, total_notional, total_risk_events,
       total_notional / nullif(sum(total_notional) OVER (PARTITION BY country), 0) AS country_share
FROM customer_mart
WHERE total_notional IS NOT NULL
QUALIFY country_position <= 10
