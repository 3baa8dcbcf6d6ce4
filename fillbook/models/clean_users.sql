SELECT * REPLACE (
    trim(name, ' ') AS name,
    lower(trim(email, ' ')) AS email,
    upper(trim(country, ' ')) AS country,
    lower(trim(account_type, ' ')) AS account_type,
    lower(trim(risk_profile, ' ')) AS risk_profile
)
FROM raw_users
WHERE user_id IS NOT NULL
