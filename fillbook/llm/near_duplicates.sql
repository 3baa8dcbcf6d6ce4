-- uses: document_words, placed_words
WITH RECURSIVE shingles AS (
    SELECT DISTINCT row_no, string_agg(lowered, ' ') OVER (PARTITION BY row_no ORDER BY place ROWS 4 PRECEDING) AS shingle
    FROM placed_words QUALIFY place >= least(4, n_words - 1)
), sizes AS (
    SELECT row_no, count(*) AS n FROM shingles GROUP BY 1
), overlapping AS (
    SELECT x.row_no AS a, y.row_no AS b, count(*) AS common FROM shingles x JOIN shingles y USING (shingle) GROUP BY 1, 2
), links AS MATERIALIZED (
    SELECT a, b FROM overlapping JOIN sizes x ON x.row_no = a JOIN sizes y ON y.row_no = b
    WHERE 100 * common >= 75 * (x.n + y.n - common)
), reached AS (
    SELECT row_no, doc_id AS other FROM document_words
    UNION SELECT b, other FROM reached JOIN links ON a = row_no
)
SELECT doc_id, coalesce(n, 0) AS n_shingles, component_id
FROM document_words LEFT JOIN sizes USING (row_no)
JOIN (SELECT row_no, min(other) AS component_id FROM reached GROUP BY 1) USING (row_no)
