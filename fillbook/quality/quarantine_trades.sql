WITH normalized AS (
    SELECT * REPLACE (lower(trim(trade_type, ' ')) AS trade_type, lower(trim(status, ' ')) AS status) FROM raw_trades
), screened AS (
    SELECT *, CASE
        WHEN trade_id IS NULL OR user_id IS NULL OR instrument_id IS NULL OR trade_type IS NULL
          OR quantity IS NULL OR price IS NULL OR trade_timestamp IS NULL OR status IS NULL THEN 'missing_value'
        WHEN trade_type NOT IN ('buy', 'sell') OR status NOT IN ('filled', 'pending', 'cancelled') THEN 'unlisted_value'
        WHEN NOT EXISTS (FROM raw_users u WHERE u.user_id = t.user_id) THEN 'unknown_user'
        WHEN NOT EXISTS (FROM raw_instruments i WHERE i.instrument_id = t.instrument_id) THEN 'unknown_instrument'
    END AS fault
    FROM normalized t
)
SELECT * EXCLUDE (fault), coalesce(fault, if(row_number() OVER rivals = 1, 'accepted', 'repeated_id')) AS verdict
FROM screened
WINDOW rivals AS (
    PARTITION BY trade_id, fault
    ORDER BY (trade_timestamp, user_id, instrument_id, trade_type, quantity, price, status) DESC
)
