-- uses: clean_trades, user_attributes, instrument_attributes
SELECT date_trunc('month', traded_at)::DATE AS month_start, account_type, instrument_type, count(*) AS order_count,
       count(*) FILTER (status = 'filled') AS filled_count,
       count(*) FILTER (status = 'pending') AS pending_count,
       count(*) FILTER (status = 'cancelled') AS cancelled_count,
       count(*) FILTER (status IS NULL OR status NOT IN ('filled', 'pending', 'cancelled')) AS other_count,
       filled_count / order_count AS fill_rate,
       coalesce(sum(notional_value) FILTER (status = 'pending'), 0) AS pending_notional
FROM clean_trades LEFT JOIN user_attributes USING (user_id) LEFT JOIN instrument_attributes USING (instrument_id)
GROUP BY month_start, account_type, instrument_type
