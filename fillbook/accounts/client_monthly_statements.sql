-- uses: filled_trades, clean_transactions
SELECT user_id, date_trunc('month', coalesce(traded_at, transacted_at))::DATE AS month_start, count(status) AS fills,
       round(coalesce(sum(notional_value) FILTER (trade_type = 'buy'), 0), 2)::DECIMAL(38, 2) AS bought_value,
       round(coalesce(sum(notional_value) FILTER (trade_type = 'sell'), 0), 2)::DECIMAL(38, 2) AS sold_value,
       coalesce(sum(amount) FILTER (transaction_type = 'deposit'), 0) AS deposits,
       coalesce(sum(amount) FILTER (transaction_type = 'withdrawal'), 0) AS withdrawals,
       coalesce(sum(fee), 0) AS fees_paid
FROM (FROM filled_trades UNION ALL BY NAME FROM clean_transactions) SEMI JOIN raw_users USING (user_id)
WHERE coalesce(traded_at, transacted_at) IS NOT NULL
GROUP BY ALL
