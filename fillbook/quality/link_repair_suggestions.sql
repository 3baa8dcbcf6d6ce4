-- uses: check_relationships
WITH parents(column_name, id) AS (
    SELECT 'user_id', user_id FROM raw_users UNION SELECT 'instrument_id', instrument_id FROM raw_instruments
)
SELECT relation, orphan.column_name, field_value, min(id) AS suggested_value, count(*) AS occurrences
FROM check_relationships orphan JOIN parents
    ON parents.column_name = orphan.column_name
    AND upper(regexp_replace(id, '[\s\p{Z}]', '', 'g')) = upper(regexp_replace(field_value, '[\s\p{Z}]', '', 'g'))
GROUP BY ALL
HAVING count(DISTINCT id) = 1
