-- uses: filled_trades, clean_risk_events
WITH bursts AS (
    SELECT user_id, traded_at, traded_at::DATE AS trade_date, count(*) OVER (
        PARTITION BY user_id ORDER BY epoch_us(traded_at) RANGE 599999999 PRECEDING
    ) AS burst
    FROM filled_trades
    WHERE user_id IS NOT NULL AND traded_at IS NOT NULL
)
SELECT user_id, trade_date, count(*) AS rapid_fills, max(burst) AS peak_burst, min(traded_at) AS first_rapid_at,
       EXISTS (
           FROM clean_risk_events e
           WHERE e.user_id = b.user_id AND event_type = 'rapid_trading' AND event_occurred_at::DATE = b.trade_date
       ) AS reported
FROM bursts b
WHERE burst >= 5
GROUP BY user_id, trade_date
