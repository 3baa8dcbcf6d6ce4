-- uses: position_fills, clean_risk_events
WITH ticks AS (
    SELECT user_id, instrument_id, traded_at,
           abs(sum(sum(if(trade_type = 'buy', quantity, -quantity))) OVER history) * max(price) AS exposure
    FROM position_fills GROUP BY user_id, instrument_id, traded_at
    WINDOW history AS (PARTITION BY user_id, instrument_id ORDER BY traded_at)
), above AS (
    SELECT *, min(if(exposure > 100000, NULL, traded_at)) OVER ahead AS ended_at FROM ticks
    WINDOW ahead AS (PARTITION BY user_id, instrument_id ORDER BY traded_at DESC)
    QUALIFY exposure > 100000
), breaches AS (
    SELECT user_id, instrument_id, min(traded_at) AS started_at, ended_at,
           round(max(exposure), 2)::DECIMAL(38, 2) AS peak_exposure
    FROM above GROUP BY ALL
)
SELECT *, EXISTS (
    FROM clean_risk_events e
    WHERE e.user_id = b.user_id AND event_type = 'large_position' AND event_occurred_at::DATE = started_at::DATE
) AS reported
FROM breaches b
