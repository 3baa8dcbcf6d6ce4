-- uses: position_fills, daily_price_bars
WITH holdings AS (
    SELECT user_id, instrument_id, day, sum(if(trade_type = 'buy', quantity, -quantity)) AS held,
           sum(if(trade_type = 'buy', notional_value, -notional_value)) AS cost
    FROM position_fills JOIN (SELECT DISTINCT trade_date AS day FROM daily_price_bars) ON traded_at::DATE <= day
    GROUP BY ALL
), accounts AS (
    SELECT user_id, day, count(*) FILTER (held <> 0) AS position_count, sum(held * close_price) AS worth,
           sum(abs(held * close_price)) AS exposure, sum(held * close_price - cost) AS profit
    FROM holdings h ASOF JOIN daily_price_bars b ON h.instrument_id = b.instrument_id AND day >= trade_date
    GROUP BY ALL
)
SELECT user_id, day AS valuation_date, position_count, round(worth, 2)::DECIMAL(38, 2) AS market_value,
       round(exposure, 2)::DECIMAL(38, 2) AS gross_exposure, round(profit, 2)::DECIMAL(38, 2) AS total_pnl,
       round(profit - lag(profit, 1, 0) OVER (PARTITION BY user_id ORDER BY day), 2)::DECIMAL(38, 2) AS daily_pnl
FROM accounts
