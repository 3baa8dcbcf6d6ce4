-- uses: risk_mart
SELECT row_number() OVER (ORDER BY risk_score DESC, entry) AS list_position, *
FROM (
    SELECT user_id, name, country, risk_profile, total_risk_events, high_severity_events, compliance_flags,
           rapid_trading_flags, concentration_risk_flags, risk_tier, risk_score, last_risk_event_at, user_total_notional
    FROM risk_mart
) entry
