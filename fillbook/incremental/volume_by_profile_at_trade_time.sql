-- uses: filled_trades, risk_profile_history
SELECT date_trunc('month', traded_at)::DATE AS month_start, version_no IS NOT NULL AS has_version, risk_profile,
       count(*) AS fills, count(DISTINCT f.user_id) AS traders, sum(notional_value) AS total_notional
FROM filled_trades f
LEFT JOIN risk_profile_history h
    ON h.user_id = f.user_id AND valid_from <= traded_at AND traded_at < coalesce(valid_to, 'infinity')
WHERE traded_at IS NOT NULL
GROUP BY ALL
