-- uses: position_fills, daily_price_bars
WITH holdings AS (
    SELECT user_id, instrument_id, sum(if(trade_type = 'buy', quantity, -quantity)) AS net_quantity,
           sum(if(trade_type = 'buy', notional_value, -notional_value)) AS cost
    FROM position_fills
    GROUP BY ALL
), marks AS (
    SELECT instrument_id, arg_max(close_price, trade_date) AS last_price FROM daily_price_bars GROUP BY ALL
)
SELECT user_id, instrument_id, net_quantity, last_price, round(cost, 2)::DECIMAL(38, 2) AS net_cost,
       round(net_quantity * last_price, 2)::DECIMAL(38, 2) AS market_value,
       round(net_quantity * last_price - cost, 2)::DECIMAL(38, 2) AS total_pnl
FROM holdings JOIN marks USING (instrument_id)
WHERE net_quantity <> 0
