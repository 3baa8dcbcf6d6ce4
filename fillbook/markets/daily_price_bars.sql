-- uses: filled_trades
SELECT instrument_id, traded_at::DATE AS trade_date,
       first(price ORDER BY traded_at, trade_id, price) AS open_price,
       max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY traded_at, trade_id, price) AS close_price,
       count(*) AS fills, sum(quantity) AS volume, sum(notional_value) / sum(quantity) AS vwap
FROM filled_trades
WHERE instrument_id IS NOT NULL AND traded_at IS NOT NULL AND price > 0 AND quantity > 0
GROUP BY ALL
