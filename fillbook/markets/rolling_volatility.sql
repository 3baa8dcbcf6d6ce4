-- uses: daily_price_bars
WITH changes AS (
    SELECT instrument_id, trade_date, close_price,
           (close_price - lag(close_price) OVER history) / lag(close_price) OVER history AS daily_return,
           max(close_price) OVER history AS peak
    FROM daily_price_bars
    WINDOW history AS (PARTITION BY instrument_id ORDER BY trade_date)
)
SELECT * EXCLUDE (peak),
       stddev_samp(daily_return) OVER (PARTITION BY instrument_id ORDER BY trade_date ROWS 19 PRECEDING) AS volatility,
       (peak - close_price) / peak AS drawdown
FROM changes
