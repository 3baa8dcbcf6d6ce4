-- uses: customer_totals, clean_risk_events
-- All columns but the refresh time. The mean is rounded in integers, as DuckDB divides decimals in floating point.
SELECT user_id, name, country, account_type, risk_profile, total_trades, total_buys, total_sells, distinct_instruments,
       round(COLUMNS('^total_(notional|bought_value|sold_value)$'), 2)::DECIMAL(38, 2) AS '\0',
       ((sign(c.total_notional) * ((floor(abs(c.total_notional) * 200)::HUGEINT + priced_fills) // (2 * priced_fills)))
           ::DECIMAL(35, 0) * 0.01)::DECIMAL(38, 2) AS avg_trade_size,
       round(net_pnl_estimate, 2)::DECIMAL(38, 2) AS net_pnl_estimate,
       total_fees_paid, total_deposits, first_trade_at, last_trade_at, trading_days_span,
       events.*,
       CASE WHEN c.total_notional IS NULL OR c.total_notional < 30000 THEN 'light'
            WHEN c.total_notional < 100000 THEN 'active'
            WHEN c.total_notional < 400000 THEN 'high_value'
            ELSE 'whale' END AS customer_segment
FROM customer_totals c, LATERAL (
    SELECT count(*) AS total_risk_events,
           count(*) FILTER (severity = 'high') AS high_risk_events,
           count(*) FILTER (severity = 'medium') AS medium_risk_events
    FROM clean_risk_events e
    WHERE e.user_id = c.user_id
) events
