-- uses: filled_trades, user_attributes, instrument_attributes
WITH described AS (
    SELECT *, traded_at = min(traded_at) OVER (PARTITION BY user_id, instrument_type) AS is_first
    FROM filled_trades JOIN user_attributes USING (user_id) JOIN instrument_attributes USING (instrument_id)
    WHERE traded_at IS NOT NULL
)
SELECT date_trunc('week', traded_at)::DATE AS week_start, risk_profile, instrument_type, count(*) AS fills,
       count(DISTINCT user_id) AS traders, count(DISTINCT user_id) FILTER (is_first) AS new_traders
FROM described
GROUP BY ALL
