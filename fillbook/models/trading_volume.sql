-- uses: filled_trades, clean_instruments
SELECT traded_at::DATE AS trade_date, instrument_id, symbol, instrument_name, instrument_type, currency,
       count(*) AS total_trades,
       count(*) FILTER (trade_type = 'buy') AS buy_count,
       count(*) FILTER (trade_type = 'sell') AS sell_count,
       sum(quantity) AS total_quantity,
       sum(if(trade_type = 'buy', quantity, 0)) AS bought_quantity,
       sum(if(trade_type = 'sell', quantity, 0)) AS sold_quantity,
       sum(notional_value) AS total_notional,
       avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price
FROM filled_trades JOIN clean_instruments USING (instrument_id)
GROUP BY ALL
