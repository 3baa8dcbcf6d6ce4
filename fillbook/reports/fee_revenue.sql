-- uses: clean_transactions, user_attributes
SELECT date_trunc('month', transacted_at)::DATE AS month_start, account_type, transaction_type,
       count(*) AS transaction_count, count(DISTINCT user_id) FILTER (fee > 0) AS paying_users,
       coalesce(sum(amount), 0) AS total_amount, coalesce(sum(fee), 0) AS total_fees,
       10000 * total_fees / nullif(total_amount, 0) AS fee_basis_points
FROM clean_transactions LEFT JOIN user_attributes USING (user_id)
GROUP BY month_start, account_type, transaction_type
