-- uses: customer_totals
SELECT * EXCLUDE (priced_fills) FROM customer_totals
