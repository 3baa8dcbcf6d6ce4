-- uses: clean_transactions, filled_trades
WITH withdrawals AS (
    SELECT transaction_id, user_id, transacted_at, amount,
           (SELECT sum(d.amount) FROM clean_transactions d
            WHERE d.user_id = w.user_id AND d.transaction_type = 'deposit' AND d.amount > 0
              AND d.transacted_at <= w.transacted_at AND d.transacted_at > w.transacted_at - INTERVAL 7 DAY) AS deposited,
           (SELECT coalesce(sum(abs(notional_value)), 0) FROM filled_trades f
            WHERE f.user_id = w.user_id
              AND traded_at <= w.transacted_at AND traded_at > w.transacted_at - INTERVAL 7 DAY) AS traded
    FROM clean_transactions w
    WHERE transaction_type = 'withdrawal' AND amount > 0
)
SELECT * REPLACE (round(traded, 2)::DECIMAL(38, 2) AS traded)
FROM withdrawals
WHERE deposited BETWEEN amount AND 2 * amount AND withdrawals.traded * 10 <= deposited
