-- uses: clean_users, clean_instruments, clean_trades, clean_transactions, clean_risk_events
-- uses: trading_volume, customer_activity, customer_mart, risk_mart
FROM (VALUES
    ('stg_users', 'staging', 'view', (SELECT count(*) FROM clean_users), 7),
    ('stg_instruments', 'staging', 'view', (SELECT count(*) FROM clean_instruments), 5),
    ('stg_trades', 'staging', 'view', (SELECT count(*) FROM clean_trades), 9),
    ('stg_transactions', 'staging', 'view', (SELECT count(*) FROM clean_transactions), 7),
    ('stg_risk_events', 'staging', 'view', (SELECT count(*) FROM clean_risk_events), 7),
    ('int_trading_volume', 'intermediate', 'view', (SELECT count(*) FROM trading_volume), 16),
    ('int_customer_activity', 'intermediate', 'view', (SELECT count(*) FROM customer_activity), 21),
    ('mart_customer_activity', 'marts', 'table', (SELECT count(*) FROM customer_mart), 24),
    ('mart_risk_signals', 'marts', 'table', (SELECT count(*) FROM risk_mart), 21)
) t(model, layer, materialized, row_count, column_count)
