-- uses: document_words, placed_words
WITH windows AS (
    SELECT row_no, place, string_agg(word, ' ') OVER (PARTITION BY row_no ORDER BY place ROWS 4 PRECEDING) AS phrase
    FROM placed_words
), repeats AS (
    SELECT row_no, place, place >= 4 AND count(*) OVER (PARTITION BY row_no, phrase) > 1 AS is_repeat FROM windows
), covered AS (
    SELECT row_no FROM repeats
    QUALIFY bool_or(is_repeat) OVER (PARTITION BY row_no ORDER BY place DESC ROWS 4 PRECEDING)
), lined AS (
    SELECT *, [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM document_words
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM lined LEFT JOIN (SELECT row_no, count(*) AS n FROM covered GROUP BY 1) USING (row_no)
