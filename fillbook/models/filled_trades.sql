-- uses: clean_trades
SELECT * FROM clean_trades WHERE status = 'filled'
