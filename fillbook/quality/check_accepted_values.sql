-- uses: checked_cells, declared_checks
SELECT relation, column_name, field_value, count(*) AS occurrences
FROM checked_cells
JOIN declared_checks USING (relation, column_name)
JOIN (VALUES
    ('account_type', ['standard', 'premium', 'institutional']),
    ('risk_profile', ['low', 'moderate', 'high']),
    ('instrument_type', ['equity', 'forex', 'crypto', 'etf', 'commodity']),
    ('trade_type', ['buy', 'sell']),
    ('status', ['filled', 'pending', 'cancelled']),
    ('transaction_type', ['trade_settlement', 'deposit', 'withdrawal', 'fee']),
    ('severity', ['low', 'medium', 'high']),
    ('customer_segment', ['whale', 'high_value', 'active', 'light']),
    ('risk_tier', ['critical', 'elevated', 'moderate', 'low'])
) lists(column_name, accepted) USING (column_name)
WHERE check_name = 'accepted_values' AND field_value IS NOT NULL AND NOT list_contains(accepted, field_value)
GROUP BY ALL
