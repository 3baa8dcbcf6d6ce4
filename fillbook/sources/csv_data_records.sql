-- uses: csv_fields
SELECT delivery_date, entity, file_name, record_no, map_from_entries(list((column_name, field_value))) AS field
FROM csv_fields
WHERE NOT is_header
GROUP BY ALL
