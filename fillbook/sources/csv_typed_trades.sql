-- uses: csv_data_records, csv_load_faults
SELECT file_name, record_no, left(field['trade_id'], 20) AS trade_id, left(field['user_id'], 20) AS user_id,
       left(field['instrument_id'], 20) AS instrument_id, left(field['trade_type'], 10) AS trade_type,
       try_cast(field['quantity'] AS DECIMAL(18, 8)) AS quantity, try_cast(field['price'] AS DECIMAL(18, 8)) AS price,
       try_cast(field['trade_timestamp'] AS TIMESTAMP) AS trade_timestamp, left(field['status'], 20) AS status
FROM csv_data_records r
WHERE entity = 'trades' AND NOT EXISTS (
    FROM csv_load_faults f
    WHERE (f.delivery_date, f.entity, f.file_name) = (r.delivery_date, r.entity, r.file_name)
      AND (f.record_no = r.record_no OR f.fault = 'unknown_column')
)
