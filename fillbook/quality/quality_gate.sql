-- uses: declared_checks, check_not_null, check_unique, check_accepted_values, check_relationships
WITH violations AS (
    SELECT relation, column_name, 'not_null' AS check_name FROM check_not_null
    UNION ALL SELECT relation, column_name, 'unique' FROM check_unique
    UNION ALL SELECT relation, column_name, 'accepted_values' FROM check_accepted_values
    UNION ALL SELECT relation, column_name, 'relationships' FROM check_relationships
), counted AS (
    SELECT relation, column_name, check_name, count(v.relation) AS failures
    FROM declared_checks LEFT JOIN violations v USING (relation, column_name, check_name)
    GROUP BY ALL
)
SELECT *, failures = 0 AS passed, max(failures) OVER () = 0 AS gate_passed FROM counted
