-- uses: filled_trades
SELECT *
FROM filled_trades
WHERE user_id IS NOT NULL AND instrument_id IS NOT NULL AND traded_at IS NOT NULL
  AND trade_type IN ('buy', 'sell') AND quantity > 0 AND price > 0
