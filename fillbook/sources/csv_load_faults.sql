-- uses: csv_fields, csv_columns
WITH judged AS (
    SELECT *, CASE
        WHEN is_header THEN if(kind IS NULL, 'unknown_column', NULL)
        WHEN field_value IS NULL THEN NULL
        WHEN kind = 'time' THEN
            if(strftime(try_cast(field_value AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = field_value, NULL, 'bad_time')
        WHEN kind IN ('d8', 'd2') AND NOT regexp_full_match(field_value, ' *[+-]?(\d+\.?\d*|\.\d+) *') THEN 'bad_number'
        WHEN kind = 'd8' AND try_cast(field_value AS DECIMAL(18, 8)) IS NULL THEN 'overflow'
        WHEN kind = 'd2' AND try_cast(field_value AS DECIMAL(18, 2)) IS NULL THEN 'overflow'
        WHEN length(rtrim(field_value, ' ')) > try_cast(kind AS INTEGER) THEN 'too_long'
    END AS fault
    FROM csv_fields LEFT JOIN csv_columns USING (entity, column_name)
    WHERE entity IN (SELECT entity FROM csv_columns)
)
SELECT delivery_date, entity, file_name, record_no, column_name, fault, if(is_header, NULL, field_value) AS field_value
FROM judged
WHERE fault IS NOT NULL
