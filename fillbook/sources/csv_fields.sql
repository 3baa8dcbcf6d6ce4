-- One row per header name and record of a file, the header included. Empty and missing fields are null.
WITH split AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || record_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda f: if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
    ) AS fields
    FROM csv_records
), headed AS (
    SELECT *, first(fields) OVER file AS header, record_no = first(record_no) OVER file AS is_header
    FROM split
    WINDOW file AS (PARTITION BY delivery_date, entity, file_name ORDER BY record_no)
)
SELECT delivery_date, entity, file_name, record_no, is_header, column_name, nullif(fields[place], '') AS field_value
FROM (SELECT *, unnest(header) AS column_name, generate_subscripts(header, 1) AS place FROM headed)
WHERE is_header OR record_text <> ''
