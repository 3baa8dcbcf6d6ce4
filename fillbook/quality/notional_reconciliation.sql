-- uses: filled_trades, trading_volume, customer_activity
WITH joined AS (
    SELECT 'trading_volume' AS model, notional_value,
           (SELECT count(*) FROM raw_instruments i WHERE i.instrument_id = f.instrument_id) AS parents
    FROM filled_trades f
    UNION ALL
    SELECT 'customer_activity', notional_value, (SELECT count(*) FROM raw_users u WHERE u.user_id = f.user_id)
    FROM filled_trades f
), modelled AS (
    SELECT 'trading_volume' AS model, coalesce(sum(total_notional), 0) AS model_notional FROM trading_volume
    UNION ALL
    SELECT 'customer_activity', coalesce(sum(total_notional), 0) FROM customer_activity
)
SELECT model, count(parents) AS fills, count(*) FILTER (parents = 0) AS dropped_fills,
       coalesce(sum(parents - 1) FILTER (parents > 1), 0)::BIGINT AS extra_fills,
       coalesce(sum(notional_value), 0) AS fill_notional,
       coalesce(sum(notional_value) FILTER (parents = 0), 0) AS dropped_notional,
       coalesce(sum(notional_value * (parents - 1)) FILTER (parents > 1), 0) AS extra_notional,
       model_notional
FROM modelled LEFT JOIN joined USING (model)
GROUP BY model, model_notional
