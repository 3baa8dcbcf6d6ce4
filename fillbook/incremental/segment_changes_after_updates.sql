-- uses: clean_trades, merged_trades
WITH states AS (
    SELECT is_new, user_id, sum(notional_value) AS notional,
           CASE WHEN notional IS NULL OR notional < 30000 THEN 1 WHEN notional < 100000 THEN 2
                WHEN notional < 400000 THEN 3 ELSE 4 END AS grade,
           ['light', 'active', 'high_value', 'whale'][grade] AS segment
    FROM (SELECT *, false AS is_new FROM clean_trades UNION ALL BY NAME SELECT *, true AS is_new FROM merged_trades)
    SEMI JOIN raw_users USING (user_id)
    WHERE status = 'filled'
    GROUP BY is_new, user_id
)
SELECT user_id, was.segment AS old_segment, now.segment AS new_segment,
       was.notional AS old_notional, now.notional AS new_notional,
       CASE WHEN was.grade IS NULL THEN 'entered' WHEN now.grade IS NULL THEN 'left'
            WHEN now.grade > was.grade THEN 'up' ELSE 'down' END AS movement
FROM (FROM states WHERE NOT is_new) was FULL JOIN (FROM states WHERE is_new) now USING (user_id)
WHERE was.grade IS DISTINCT FROM now.grade
