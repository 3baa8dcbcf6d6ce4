SELECT event_id, user_id, nullif(trim(trade_id, ' '), '') AS trade_id,
       lower(trim(event_type, ' ')) AS event_type, lower(trim(severity, ' ')) AS severity,
       event_timestamp AS event_occurred_at, trim(description, ' ') AS description
FROM raw_risk_events
WHERE event_id IS NOT NULL
