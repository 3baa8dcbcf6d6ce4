-- uses: updated_raw_trades as raw_trades, customer_mart
SELECT * FROM customer_mart
