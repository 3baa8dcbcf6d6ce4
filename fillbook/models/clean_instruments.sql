SELECT instrument_id, upper(trim(symbol, ' ')) AS symbol, trim(name, ' ') AS instrument_name,
       lower(trim(instrument_type, ' ')) AS instrument_type, upper(trim(currency, ' ')) AS currency
FROM raw_instruments
WHERE instrument_id IS NOT NULL
