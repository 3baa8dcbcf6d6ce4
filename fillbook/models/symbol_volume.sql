-- uses: trading_volume
SELECT symbol, instrument_type, sum(total_trades)::BIGINT AS total_trades,
       sum(total_notional) AS total_notional, avg(avg_price) AS avg_price
FROM trading_volume
GROUP BY ALL
