-- uses: document_words
-- The caller defines the macro is_held_out(doc_id).
WITH tokens AS (
    SELECT row_no, doc_id, is_held_out(doc_id) AS held_out, unnest(list_append(lowered, '')) AS token FROM document_words
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY 1
), totals AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 0.5) / (n + 0.5 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY row_no, doc_id, held_out, n
