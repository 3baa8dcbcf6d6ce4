-- uses: filled_trades, clean_risk_events
WITH days AS (
    SELECT user_id, traded_at::DATE AS trade_date, count(*) AS fills, coalesce(sum(notional_value), 0) AS notional
    FROM filled_trades
    GROUP BY ALL
)
SELECT d.*, (d.trade_date - max(past.trade_date) - 1)::INTEGER AS quiet_days,
       d.notional / nullif(avg(past.notional), 0) AS size_ratio,
       EXISTS (
           FROM clean_risk_events e
           WHERE e.user_id = d.user_id AND event_type = 'dormant_wakeup' AND event_occurred_at::DATE = d.trade_date
       ) AS reported
FROM days d JOIN days past ON past.user_id = d.user_id AND past.trade_date < d.trade_date
GROUP BY d.user_id, d.trade_date, d.fills, d.notional
HAVING quiet_days >= 45
