-- uses: updated_raw_trades as raw_trades, trading_volume
SELECT * FROM trading_volume
