-- uses: position_fills
-- Pairs each purchase with the sales whose units overlap its own.
WITH lots AS (
    SELECT *, sum(quantity) OVER (
        PARTITION BY user_id, instrument_id, trade_type ORDER BY traded_at, trade_id, price ROWS UNBOUNDED PRECEDING
    ) AS last_unit
    FROM position_fills
), matches AS (
    SELECT user_id, instrument_id, b.price AS paid, s.price AS received,
           least(b.last_unit, s.last_unit) - greatest(b.last_unit - b.quantity, s.last_unit - s.quantity) AS units
    FROM lots b JOIN lots s USING (user_id, instrument_id)
    WHERE b.trade_type = 'buy' AND s.trade_type = 'sell' AND units > 0
), matched AS (
    SELECT user_id, instrument_id, sum(units) AS units, sum(units * paid) AS paid, sum(units * received) AS received
    FROM matches
    GROUP BY ALL
), positions AS (
    SELECT user_id, instrument_id, sum(if(trade_type = 'buy', quantity, -quantity)) AS open_quantity,
           sum(if(trade_type = 'buy', notional_value, 0)) AS bought,
           sum(if(trade_type = 'sell', notional_value, 0)) AS sold
    FROM position_fills
    GROUP BY ALL
)
SELECT user_id, instrument_id, coalesce(units, 0) AS matched_quantity,
       round(coalesce(received - paid, 0), 2)::DECIMAL(38, 2) AS realized_pnl, open_quantity,
       round(if(open_quantity > 0, bought - coalesce(paid, 0), coalesce(received, 0) - sold), 2)::DECIMAL(38, 2)
           AS open_cost
FROM positions LEFT JOIN matched USING (user_id, instrument_id)
