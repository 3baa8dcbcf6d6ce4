-- uses: filled_trades
WITH compared AS (
    SELECT *, median(price::DECIMAL(28, 10)) OVER market AS middle, count(*) OVER market AS prices
    FROM filled_trades
    WHERE instrument_id IS NOT NULL AND traded_at IS NOT NULL AND price > 0
    WINDOW market AS (PARTITION BY instrument_id, traded_at::DATE)
)
SELECT trade_id, user_id, instrument_id, traded_at, price, middle::DOUBLE AS median_price,
       (price - middle) / middle AS deviation
FROM compared
WHERE prices >= 3 AND abs(price - middle) * 10 > middle
