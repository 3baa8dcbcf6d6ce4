-- uses: filled_trades, clean_transactions
WITH flows AS (
    SELECT user_id, traded_at::DATE AS balance_date,
           CASE trade_type WHEN 'sell' THEN notional_value WHEN 'buy' THEN -notional_value END AS flow
    FROM filled_trades
    UNION ALL
    SELECT user_id, transacted_at::DATE,
           CASE transaction_type WHEN 'deposit' THEN amount WHEN 'withdrawal' THEN -amount WHEN 'fee' THEN -amount END
    FROM clean_transactions
    UNION ALL
    SELECT user_id, transacted_at::DATE, -fee FROM clean_transactions
), balances AS (
    SELECT user_id, balance_date, coalesce(sum(flow), 0) AS net_flow,
           sum(net_flow) OVER (PARTITION BY user_id ORDER BY balance_date) AS balance
    FROM flows
    WHERE user_id IS NOT NULL AND balance_date IS NOT NULL
    GROUP BY user_id, balance_date
)
SELECT *, min(balance) OVER (PARTITION BY user_id ORDER BY balance_date) AS lowest_balance FROM balances
