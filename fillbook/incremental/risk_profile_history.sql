WITH observed AS (
    SELECT user_id, extracted_at,
           min({'risk': lower(trim(risk_profile, ' ')), 'account': lower(trim(account_type, ' '))}) AS settings
    FROM profile_extracts
    WHERE user_id IS NOT NULL
    GROUP BY ALL
), changes AS (
    FROM observed QUALIFY settings IS DISTINCT FROM lag(settings) OVER (PARTITION BY user_id ORDER BY extracted_at)
)
SELECT user_id, (row_number() OVER versions)::INTEGER AS version_no, settings.risk AS risk_profile,
       settings.account AS account_type, extracted_at AS valid_from, lead(extracted_at) OVER versions AS valid_to,
       valid_to IS NULL AS is_current
FROM changes
WINDOW versions AS (PARTITION BY user_id ORDER BY extracted_at)
