-- DuckDB keeps a product of two 18-digit decimals at 18 digits, so one side is widened.
SELECT trade_id, user_id, instrument_id, lower(trim(trade_type, ' ')) AS trade_type, quantity, price,
       quantity::DECIMAL(19, 8) * price AS notional_value, trade_timestamp AS traded_at,
       lower(trim(status, ' ')) AS status
FROM raw_trades
WHERE trade_id IS NOT NULL
