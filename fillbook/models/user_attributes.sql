-- uses: clean_users
SELECT user_id, min(account_type) AS account_type, min(risk_profile) AS risk_profile, min(created_at) AS created_at
FROM clean_users
GROUP BY user_id
