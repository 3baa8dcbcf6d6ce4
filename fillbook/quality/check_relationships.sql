-- uses: clean_trades, clean_transactions, clean_risk_events
SELECT 'stg_trades' AS relation, 'user_id' AS column_name, trade_id AS row_id, user_id AS field_value
FROM clean_trades ANTI JOIN raw_users USING (user_id) WHERE user_id IS NOT NULL
UNION ALL
SELECT 'stg_trades', 'instrument_id', trade_id, instrument_id
FROM clean_trades ANTI JOIN raw_instruments USING (instrument_id) WHERE instrument_id IS NOT NULL
UNION ALL
SELECT 'stg_transactions', 'user_id', transaction_id, user_id
FROM clean_transactions ANTI JOIN raw_users USING (user_id) WHERE user_id IS NOT NULL
UNION ALL
SELECT 'stg_risk_events', 'user_id', event_id, user_id
FROM clean_risk_events ANTI JOIN raw_users USING (user_id) WHERE user_id IS NOT NULL
