-- uses: clean_risk_events, clean_instruments
WITH followed AS (
    SELECT e.*,
           CASE WHEN e.trade_id IS NULL THEN 'no_trade'
                WHEN NOT EXISTS (FROM raw_trades t WHERE t.trade_id = e.trade_id) THEN 'unknown_trade'
                WHEN NOT EXISTS (FROM raw_trades t WHERE t.trade_id = e.trade_id AND t.user_id = e.user_id)
                    THEN 'other_user'
                ELSE 'linked' END AS link,
           (SELECT min(instrument_type) FROM raw_trades t JOIN clean_instruments USING (instrument_id)
            WHERE t.trade_id = e.trade_id AND t.user_id = e.user_id) AS instrument_type
    FROM clean_risk_events e
)
SELECT link, instrument_type, event_type, count(*) AS event_count,
       count(*) FILTER (severity = 'high') AS high_events, count(DISTINCT user_id) AS flagged_users
FROM followed
GROUP BY ALL
