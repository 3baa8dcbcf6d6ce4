-- uses: buyer_links, coordinated_rings, risk_mart
-- A shortest path has fewer links than its ring has members, which ends the walks.
WITH RECURSIVE walks(user_id, hops, origin) AS (
    SELECT user_id, 0, user_id FROM risk_mart WHERE risk_tier = 'critical'
    UNION
    SELECT partner, hops + 1, origin
    FROM walks JOIN buyer_links USING (user_id) JOIN coordinated_rings USING (user_id)
    WHERE hops < ring_size
)
SELECT user_id, min(hops) AS hops, first(origin ORDER BY walks.hops, origin) AS nearest_critical_user
FROM walks
GROUP BY user_id
