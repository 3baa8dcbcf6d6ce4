-- uses: daily_price_bars
WITH changes AS (
    SELECT today.instrument_id, today.trade_date,
           ((today.close_price - eve.close_price)::DECIMAL(28, 8) * 100000000)::BIGINT
               / (eve.close_price::DECIMAL(28, 8) * 100000000)::BIGINT AS change
    FROM daily_price_bars today
    JOIN daily_price_bars eve ON eve.instrument_id = today.instrument_id AND eve.trade_date = today.trade_date - 1
)
SELECT a.instrument_id AS instrument_a, b.instrument_id AS instrument_b, count(*) AS common_days,
       if(min(a.change) < max(a.change) AND min(b.change) < max(b.change), corr(a.change, b.change), NULL) AS correlation
FROM changes a JOIN changes b ON a.trade_date = b.trade_date AND a.instrument_id < b.instrument_id
GROUP BY ALL
HAVING count(*) >= 5
