-- The raw trades as a full export would show them after all updates.
SELECT *, NULL::BIGINT AS update_id FROM main.raw_trades ANTI JOIN trade_updates USING (trade_id)
UNION ALL BY NAME
SELECT * EXCLUDE (received_at)
FROM trade_updates
WHERE trade_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY received_at DESC, update_id DESC) = 1
