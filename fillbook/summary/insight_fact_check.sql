-- uses: parse_insights, user_attributes, risk_mart
WITH words AS (
    SELECT reply_id, part, unnest(regexp_extract_all(text, '\b[A-Za-z]+[-_]?\d+\b')) AS user_id
    FROM parse_insights UNPIVOT (text FOR part IN (anomaly_summary, risk_explanation, operational_insight))
), mentions AS (
    SELECT reply_id, user_id, user_id NOT IN (SELECT user_id FROM user_attributes) AS is_unknown,
           bool_or(part = 'risk_explanation')
               AND user_id IN (SELECT user_id FROM user_attributes EXCEPT SELECT user_id FROM risk_mart) AS is_unflagged
    FROM words
    WHERE regexp_replace(user_id, '\d+', '0') IN (SELECT regexp_replace(user_id, '\d+', '0', 'g') FROM user_attributes)
    GROUP BY reply_id, user_id
)
SELECT reply_id, execution_date, count(user_id) AS named_accounts, count(*) FILTER (is_unknown) AS unknown_accounts,
       count(*) FILTER (is_unflagged) AS unflagged_accounts, unknown_accounts + unflagged_accounts = 0 AS grounded,
       coalesce(string_agg(user_id, ',' ORDER BY user_id) FILTER (is_unknown), '') AS unknown_ids,
       coalesce(string_agg(user_id, ',' ORDER BY user_id) FILTER (is_unflagged), '') AS unflagged_ids
FROM parse_insights LEFT JOIN mentions USING (reply_id)
WHERE valid
GROUP BY reply_id, execution_date
