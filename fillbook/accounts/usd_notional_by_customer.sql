-- uses: filled_trades, clean_instruments, instrument_attributes
WITH quotes AS (
    SELECT symbol, traded_at AS quoted_at, max(price) AS rate
    FROM filled_trades JOIN clean_instruments USING (instrument_id)
    WHERE instrument_type = 'forex' AND traded_at IS NOT NULL AND price > 0
    GROUP BY ALL
), converted AS (
    SELECT user_id, notional_value::DOUBLE * if(currency = 'USD', 1, rate) AS dollars
    FROM (FROM filled_trades LEFT JOIN instrument_attributes USING (instrument_id)) f
    ASOF LEFT JOIN quotes q ON q.symbol = f.currency || '/USD' AND q.quoted_at <= f.traded_at
)
SELECT user_id, count(*) AS fills, count(*) - count(dollars) AS unconverted_fills,
       coalesce(sum(dollars), 0) AS usd_notional
FROM converted
WHERE user_id IS NOT NULL
GROUP BY ALL
