SELECT relation, unnest(string_split(column_names, ' ')) AS column_name, check_name
FROM (VALUES
    ('raw_users', 'user_id', 'user_id', 'account_type risk_profile', NULL),
    ('raw_instruments', 'instrument_id', 'instrument_id', 'instrument_type', NULL),
    ('raw_trades', 'trade_id user_id instrument_id trade_type status', 'trade_id', 'trade_type status', NULL),
    ('raw_transactions', 'transaction_id', 'transaction_id', 'transaction_type', NULL),
    ('raw_risk_events', 'event_id', 'event_id', 'severity', NULL),
    ('stg_users', 'user_id', 'user_id', 'account_type risk_profile', NULL),
    ('stg_instruments', 'instrument_id', 'instrument_id', 'instrument_type', NULL),
    ('stg_trades', 'trade_id user_id instrument_id trade_type quantity price status', 'trade_id',
        'trade_type status', 'user_id instrument_id'),
    ('stg_transactions', 'transaction_id user_id', 'transaction_id', 'transaction_type', 'user_id'),
    ('stg_risk_events', 'event_id user_id severity', 'event_id', 'severity', 'user_id'),
    ('int_trading_volume', 'trade_date instrument_id total_trades', NULL, NULL, NULL),
    ('int_customer_activity', 'user_id total_trades', 'user_id', NULL, NULL),
    ('mart_customer_activity', 'user_id total_trades total_notional customer_segment', 'user_id',
        'customer_segment', NULL),
    ('mart_risk_signals', 'user_id risk_tier risk_score', 'user_id', 'risk_tier', NULL)
) t(relation, not_null, "unique", accepted_values, relationships)
UNPIVOT (column_names FOR check_name IN (not_null, "unique", accepted_values, relationships))
