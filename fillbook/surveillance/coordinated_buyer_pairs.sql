-- uses: filled_trades
WITH present AS (
    SELECT DISTINCT user_id, instrument_id, date_trunc('second', traded_at) AS moment
    FROM filled_trades
    WHERE trade_type = 'buy'
)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS occasions, count(DISTINCT instrument_id) AS instruments,
       min(moment) AS first_at, max(moment) AS last_at
FROM present a JOIN present b USING (instrument_id, moment)
WHERE a.user_id < b.user_id
GROUP BY ALL
HAVING count(*) >= 3
