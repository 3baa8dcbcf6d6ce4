-- uses: clean_instruments
SELECT instrument_id, min(instrument_type) AS instrument_type, min(currency) AS currency
FROM clean_instruments
GROUP BY instrument_id
