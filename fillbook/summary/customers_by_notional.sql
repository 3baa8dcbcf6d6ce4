-- uses: customer_mart
SELECT row_number() OVER (ORDER BY total_notional DESC NULLS FIRST, entry) AS list_position, * FROM customer_mart entry
