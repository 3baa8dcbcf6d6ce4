-- uses: coordinated_buyer_pairs
SELECT user_a AS user_id, user_b AS partner FROM coordinated_buyer_pairs
UNION ALL
SELECT user_b, user_a FROM coordinated_buyer_pairs
