-- uses: checked_cells, declared_checks
SELECT relation, column_name, field_value, count(*) AS occurrences
FROM checked_cells JOIN declared_checks USING (relation, column_name)
WHERE check_name = 'unique' AND field_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
