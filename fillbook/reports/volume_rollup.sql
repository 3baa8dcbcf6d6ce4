-- uses: trading_volume
SELECT grouping(month_start, instrument_type, currency)::INTEGER AS rollup_level, month_start, instrument_type, currency,
       sum(total_trades)::BIGINT AS total_trades, sum(buy_count)::BIGINT AS buy_count,
       sum(sell_count)::BIGINT AS sell_count, count(DISTINCT instrument_id) AS instruments,
       sum(total_notional) AS total_notional
FROM (SELECT *, date_trunc('month', trade_date)::DATE AS month_start FROM trading_volume)
GROUP BY CUBE (month_start, instrument_type, currency)
HAVING count(*) > 0
