-- uses: open_positions, rolling_volatility
WITH scenarios AS (
    SELECT DISTINCT trade_date FROM rolling_volatility WHERE daily_return IS NOT NULL
), worst AS (
    SELECT user_id, -sum(market_value * coalesce(daily_return, 0)) AS loss
    FROM open_positions CROSS JOIN scenarios LEFT JOIN rolling_volatility USING (instrument_id, trade_date)
    GROUP BY user_id, trade_date
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY loss DESC) <= ceil(count(*) OVER (PARTITION BY user_id) / 20)
)
SELECT user_id, position_count, (SELECT count(*) FROM scenarios) AS scenario_count, min(loss) AS value_at_risk,
       avg(loss) AS expected_shortfall, max(loss) AS worst_loss
FROM (SELECT user_id, count(*) AS position_count FROM open_positions GROUP BY ALL) LEFT JOIN worst USING (user_id)
GROUP BY user_id, position_count
