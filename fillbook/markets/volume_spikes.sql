-- uses: filled_trades
WITH daily AS (
    SELECT instrument_id, traded_at::DATE AS trade_date, sum(notional_value) AS total_notional
    FROM filled_trades
    WHERE notional_value IS NOT NULL
    GROUP BY ALL
)
SELECT d.instrument_id, d.trade_date, d.total_notional, count(*) AS baseline_days,
       avg(past.total_notional) AS baseline_notional, d.total_notional / avg(past.total_notional) AS spike_ratio
FROM daily d JOIN daily past ON past.instrument_id = d.instrument_id AND d.trade_date - past.trade_date BETWEEN 1 AND 28
GROUP BY d.instrument_id, d.trade_date, d.total_notional
HAVING count(*) >= 7 AND sum(past.total_notional) > 0 AND d.total_notional * count(*) > 3 * sum(past.total_notional)
