-- uses: customer_mart
SELECT row_number() OVER (ORDER BY total_notional DESC NULLS FIRST, entry) AS list_position, *
FROM (
    SELECT user_id, name, country, account_type, risk_profile, total_trades, total_notional, avg_trade_size,
           net_pnl_estimate, total_fees_paid, customer_segment, total_risk_events, high_risk_events, trading_days_span
    FROM customer_mart
) entry
QUALIFY list_position <= 10
