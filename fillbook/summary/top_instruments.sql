-- uses: symbol_volume
SELECT row_number() OVER (ORDER BY total_notional DESC NULLS FIRST, symbol, instrument_type) AS list_position, *
FROM symbol_volume
QUALIFY list_position <= 5
