-- uses: clean_users, clean_instruments, clean_trades, clean_transactions, clean_risk_events
-- uses: trading_volume, customer_activity, customer_mart, risk_mart
-- Every field of every checked relation, as text.
WITH documents(relation, row_id, fields) AS (
    SELECT 'raw_users', user_id, to_json(r) FROM raw_users r
    UNION ALL SELECT 'raw_instruments', instrument_id, to_json(r) FROM raw_instruments r
    UNION ALL SELECT 'raw_trades', trade_id, to_json(r) FROM raw_trades r
    UNION ALL SELECT 'raw_transactions', transaction_id, to_json(r) FROM raw_transactions r
    UNION ALL SELECT 'raw_risk_events', event_id, to_json(r) FROM raw_risk_events r
    UNION ALL SELECT 'stg_users', user_id, to_json(r) FROM clean_users r
    UNION ALL SELECT 'stg_instruments', instrument_id, to_json(r) FROM clean_instruments r
    UNION ALL SELECT 'stg_trades', trade_id, to_json(r) FROM clean_trades r
    UNION ALL SELECT 'stg_transactions', transaction_id, to_json(r) FROM clean_transactions r
    UNION ALL SELECT 'stg_risk_events', event_id, to_json(r) FROM clean_risk_events r
    UNION ALL SELECT 'int_trading_volume', instrument_id, to_json(r) FROM trading_volume r
    UNION ALL SELECT 'int_customer_activity', user_id, to_json(r) FROM customer_activity r
    UNION ALL SELECT 'mart_customer_activity', user_id, to_json(r) FROM customer_mart r
    UNION ALL SELECT 'mart_risk_signals', user_id, to_json(r) FROM risk_mart r
), entries AS (
    SELECT relation, row_id, unnest(map_entries(fields::MAP(VARCHAR, VARCHAR))) AS entry FROM documents
)
SELECT relation, entry.key AS column_name, row_id, entry.value AS field_value FROM entries
