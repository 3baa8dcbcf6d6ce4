-- uses: clean_risk_events, filled_trades
SELECT event_id, e.user_id, severity, event_occurred_at,
       count(*) FILTER (traded_at > event_occurred_at - INTERVAL 72 HOUR) AS window_fills,
       coalesce(sum(notional_value) FILTER (traded_at > event_occurred_at - INTERVAL 72 HOUR), 0) AS window_notional,
       max(traded_at) AS last_fill_at
FROM (SELECT *, row_number() OVER () AS event_row FROM clean_risk_events) e
LEFT JOIN filled_trades f ON f.user_id = e.user_id AND traded_at <= event_occurred_at
GROUP BY event_row, event_id, e.user_id, severity, event_occurred_at
