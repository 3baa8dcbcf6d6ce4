-- uses: filled_trades, clean_transactions
WITH filled AS (
    SELECT trade_id, count(*) AS n, round(sum(notional_value), 2)::DECIMAL(38, 2) AS expected_amount
    FROM filled_trades
    GROUP BY ALL
), settled AS (
    SELECT trade_id, count(*) AS n, sum(amount) AS settled_amount
    FROM clean_transactions
    WHERE transaction_type = 'trade_settlement' AND trade_id IS NOT NULL
    GROUP BY ALL
)
SELECT trade_id, coalesce(filled.n, 0) AS fills, coalesce(settled.n, 0) AS settlements,
       expected_amount, settled_amount, settled_amount - expected_amount AS difference,
       CASE WHEN fills = 0 THEN 'no_fill' WHEN fills > 1 THEN 'repeated_fill' WHEN settlements = 0 THEN 'unsettled'
            WHEN difference IS NULL THEN 'unpriced' WHEN difference BETWEEN -0.01 AND 0.01 THEN 'matched'
            ELSE 'amount_break' END AS outcome
FROM filled FULL JOIN settled USING (trade_id)
