-- uses: updated_raw_trades
SELECT trade_id, user_id, instrument_id, lower(trim(trade_type, ' ')) AS trade_type, quantity, price,
       quantity::DECIMAL(19, 8) * price AS notional_value, trade_timestamp AS traded_at,
       lower(trim(status, ' ')) AS status, update_id
FROM updated_raw_trades
WHERE trade_id IS NOT NULL
