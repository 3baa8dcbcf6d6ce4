SELECT transaction_id, user_id, nullif(trim(trade_id, ' '), '') AS trade_id, amount, fee,
       lower(trim(transaction_type, ' ')) AS transaction_type, transaction_timestamp AS transacted_at
FROM raw_transactions
WHERE transaction_id IS NOT NULL
