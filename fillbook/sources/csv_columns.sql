-- The raw columns: a number is a length limit, 'd8' and 'd2' are decimals of that scale.
SELECT entity, split_part(spec, ':', 1) AS column_name, split_part(spec, ':', 2) AS kind, place
FROM (
    SELECT entity, unnest(string_split(specs, ' ')) AS spec, generate_subscripts(string_split(specs, ' '), 1) AS place
    FROM (VALUES
        ('users', 'user_id:20 name:100 email:150 country:10 account_type:20 risk_profile:20 created_at:time'),
        ('instruments', 'instrument_id:20 symbol:20 name:100 instrument_type:20 currency:10'),
        ('trades', 'trade_id:20 user_id:20 instrument_id:20 trade_type:10 quantity:d8 price:d8 '
            || 'trade_timestamp:time status:20'),
        ('transactions', 'transaction_id:20 user_id:20 trade_id:20 amount:d2 fee:d2 transaction_type:30 '
            || 'transaction_timestamp:time'),
        ('risk_events', 'event_id:20 user_id:20 trade_id:20 event_type:50 severity:20 event_timestamp:time '
            || 'description:text')
    ) t(entity, specs)
)
