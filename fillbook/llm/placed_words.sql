-- uses: document_words
SELECT row_no, doc_id, len(words) AS n_words, unnest(range(len(words))) AS place, unnest(words) AS word,
    unnest(lowered) AS lowered
FROM document_words
