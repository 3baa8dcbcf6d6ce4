-- uses: position_fills
SELECT user_id, instrument_id, s.trade_id AS sell_trade_id, s.traded_at AS sold_at,
       b.trade_id AS buy_trade_id, b.traded_at AS bought_at, s.quantity = b.quantity AS same_quantity,
       (s.price - b.price)::DECIMAL(18, 8) AS price_change
FROM (SELECT *, row_number() OVER () AS sale FROM position_fills WHERE trade_type = 'sell') s
JOIN position_fills b USING (user_id, instrument_id)
WHERE b.trade_type = 'buy' AND b.traded_at BETWEEN s.traded_at - INTERVAL 600 SECOND AND s.traded_at
QUALIFY row_number() OVER (PARTITION BY sale ORDER BY (b.traded_at, b.trade_id, b.price, b.quantity) DESC) = 1
