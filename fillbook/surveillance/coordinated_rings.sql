-- uses: buyer_links
WITH RECURSIVE reach(user_id, reached) AS (
    SELECT user_id, partner FROM buyer_links
    UNION
    SELECT reach.user_id, partner FROM reach JOIN buyer_links l ON l.user_id = reached
), members AS (
    SELECT user_id, min(reached) AS ring_id,
           (SELECT count(*) FROM buyer_links l WHERE l.user_id = reach.user_id) AS user_links
    FROM reach
    GROUP BY user_id
)
SELECT user_id, ring_id, count(*) OVER ring AS ring_size, (sum(user_links) OVER ring // 2)::BIGINT AS ring_links,
       user_links
FROM members
WINDOW ring AS (PARTITION BY ring_id)
