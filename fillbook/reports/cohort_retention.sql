-- uses: user_attributes, filled_trades
WITH members AS (
    SELECT user_id, date_trunc('month', created_at)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM user_attributes
)
SELECT cohort_month, date_diff('month', cohort_month, traded_at::DATE)::INTEGER AS months_since, cohort_size,
       count(DISTINCT user_id) AS active_users, active_users / cohort_size AS retention
FROM members JOIN filled_trades USING (user_id)
WHERE traded_at >= cohort_month
GROUP BY cohort_month, months_since, cohort_size
