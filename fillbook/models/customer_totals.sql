-- uses: filled_trades, clean_users, clean_transactions
SELECT u.user_id, name, email, country, account_type, risk_profile,
       count(DISTINCT trade_id) AS total_trades,
       count(*) FILTER (trade_type = 'buy') AS total_buys,
       count(*) FILTER (trade_type = 'sell') AS total_sells,
       count(DISTINCT instrument_id) AS distinct_instruments,
       sum(notional_value) AS total_notional,
       sum(if(trade_type = 'buy', notional_value, 0)) AS total_bought_value,
       sum(if(trade_type = 'sell', notional_value, 0)) AS total_sold_value,
       avg(notional_value) AS avg_trade_size, min(traded_at) AS first_trade_at, max(traded_at) AS last_trade_at,
       (SELECT coalesce(sum(fee), 0) FROM clean_transactions m WHERE m.user_id = u.user_id) AS total_fees_paid,
       (SELECT coalesce(sum(amount), 0) FROM clean_transactions m
        WHERE m.user_id = u.user_id AND transaction_type = 'deposit') AS total_deposits,
       (SELECT count(*) FROM clean_transactions m
        WHERE m.user_id = u.user_id AND transaction_type = 'trade_settlement') AS total_settlements,
       total_sold_value - total_bought_value AS net_pnl_estimate,
       date_diff('day', first_trade_at::DATE, last_trade_at::DATE)::INTEGER AS trading_days_span,
       count(notional_value) AS priced_fills
FROM filled_trades f JOIN clean_users u ON f.user_id = u.user_id
GROUP BY u.user_id, name, email, country, account_type, risk_profile
