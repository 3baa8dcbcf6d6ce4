-- uses: document_words, placed_words
WITH windows AS (
    SELECT *, md5(string_agg(word, ' ') OVER (PARTITION BY row_no ORDER BY place ROWS 49 PRECEDING)) AS passage
    FROM placed_words
), repeats AS (
    SELECT *, place >= 49 AND coalesce(min(doc_id) OVER (PARTITION BY passage) < doc_id, false) AS is_repeat FROM windows
), uncovered AS (
    SELECT row_no, place, word FROM repeats
    QUALIFY NOT bool_or(is_repeat) OVER (PARTITION BY row_no ORDER BY place DESC ROWS 49 PRECEDING)
), kept AS (
    SELECT row_no, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS rest FROM uncovered GROUP BY 1
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n, 0) AS n_removed, sha256(coalesce(rest, '')) AS kept_sha256
FROM document_words LEFT JOIN kept USING (row_no)
