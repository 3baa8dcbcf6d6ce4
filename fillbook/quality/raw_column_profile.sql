WITH documents(table_name, fields) AS (
    SELECT 'raw_users', to_json(r) FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_users) r
    UNION ALL SELECT 'raw_instruments', to_json(r) FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_instruments) r
    UNION ALL SELECT 'raw_trades', to_json(r) FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_trades) r
    UNION ALL SELECT 'raw_transactions', to_json(r) FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_transactions) r
    UNION ALL SELECT 'raw_risk_events', to_json(r) FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_risk_events) r
), cells AS (
    SELECT table_name, entry.key AS column_name, entry.value AS cell,
           count(entry.value) OVER (PARTITION BY table_name, entry.key, entry.value) AS alike
    FROM (SELECT table_name, unnest(map_entries(fields::MAP(VARCHAR, VARCHAR))) AS entry FROM documents)
), declared AS (
    SELECT table_name, column_name, data_type = 'VARCHAR' AS is_text
    FROM information_schema.columns
    WHERE starts_with(table_name, 'raw_')
)
SELECT table_name, column_name, count(alike) AS row_count, count(alike) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count, coalesce(max(alike), 0) AS top_value_count,
       if(is_text, count(*) FILTER (cell LIKE ' %' OR cell LIKE '% '), NULL) AS padded_count,
       if(is_text, max(length(cell)), NULL)::INTEGER AS max_length
FROM declared LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, is_text
