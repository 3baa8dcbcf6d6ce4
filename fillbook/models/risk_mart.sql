-- uses: clean_risk_events, clean_users, filled_trades
-- All columns but the refresh time.
SELECT u.user_id, name, country, account_type, risk_profile,
       count(*) AS total_risk_events,
       count(*) FILTER (severity = 'high') AS high_severity_events,
       count(*) FILTER (severity = 'medium') AS medium_severity_events,
       count(*) FILTER (severity = 'low') AS low_severity_events,
       count(DISTINCT event_type) AS distinct_event_types,
       count(*) FILTER (event_type = 'compliance_flag') AS compliance_flags,
       count(*) FILTER (event_type = 'large_position') AS large_position_flags,
       count(*) FILTER (event_type = 'rapid_trading') AS rapid_trading_flags,
       count(*) FILTER (event_type = 'concentration_risk') AS concentration_risk_flags,
       min(event_occurred_at) AS first_risk_event_at, max(event_occurred_at) AS last_risk_event_at,
       (SELECT round(coalesce(sum(notional_value), 0), 2) FROM filled_trades f WHERE f.user_id = u.user_id)
           ::DECIMAL(38, 2) AS user_total_notional,
       (SELECT count(*) FROM filled_trades f WHERE f.user_id = u.user_id) AS user_total_trades,
       CASE WHEN high_severity_events >= 3 OR compliance_flags >= 2 THEN 'critical'
            WHEN high_severity_events >= 1 THEN 'elevated'
            WHEN medium_severity_events >= 3 THEN 'moderate'
            ELSE 'low' END AS risk_tier,
       least(25 * high_severity_events + 10 * medium_severity_events + 3 * low_severity_events
             + 20 * compliance_flags, 100) AS risk_score
FROM clean_risk_events e JOIN clean_users u ON e.user_id = u.user_id
GROUP BY u.user_id, name, country, account_type, risk_profile
