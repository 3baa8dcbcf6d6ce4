-- uses: top_customers, risk_ranking, top_instruments
SELECT 'customer_activity' AS section, list_position, user_id AS entry_id, customer_segment AS entry_class,
       total_notional AS metric, total_trades AS entry_count
FROM top_customers
UNION ALL
SELECT 'risk_signals', list_position, user_id, risk_tier, risk_score, total_risk_events FROM risk_ranking
UNION ALL
SELECT 'volume_summary', list_position, symbol, instrument_type, round(total_notional, 2), total_trades
FROM top_instruments
