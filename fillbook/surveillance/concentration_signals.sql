-- uses: open_positions, clean_risk_events
WITH shares AS (
    SELECT user_id, instrument_id, abs(market_value) AS exposure,
           abs(market_value) / sum(abs(market_value)) OVER (PARTITION BY user_id) AS part
    FROM open_positions
    WHERE market_value <> 0
)
SELECT user_id, count(*) AS position_count, sum(exposure) AS gross_exposure,
       first(instrument_id ORDER BY exposure DESC, instrument_id) AS top_instrument_id,
       max(part) AS top_share, sum(part * part) AS concentration_index,
       2 * max(exposure) > sum(exposure) AS concentrated,
       EXISTS (FROM clean_risk_events e WHERE e.user_id = s.user_id AND event_type = 'concentration_risk') AS reported
FROM shares s
GROUP BY user_id
