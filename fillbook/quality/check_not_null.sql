-- uses: checked_cells, declared_checks
SELECT relation, column_name, row_id
FROM checked_cells JOIN declared_checks USING (relation, column_name)
WHERE check_name = 'not_null' AND field_value IS NULL
