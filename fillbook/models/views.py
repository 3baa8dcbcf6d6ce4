"""Spark SQL definitions of the staging and intermediate models, since persistent views must be defined in SQL.

Tests verify that each query returns the same columns, types and rows as its DataFrame implementation. Names in
braces are placeholders for warehouse tables and views.
"""

from fillbook.functions.money import (
    MONEY_TYPE,
    NOTIONAL_TYPE,
    TOTAL_NOTIONAL_TYPE,
    TOTAL_QUANTITY_TYPE,
)


def _exact_multiple_sql(total: str) -> str:
    """Return the SQL equivalent of :func:`fillbook.functions.money.exact_multiply`."""
    multiplier = "CAST(copies AS decimal(15,0))"
    integer_part = f"CAST({total} - {total} % 1 AS decimal(22,0))"
    product = f"CAST({integer_part} * {multiplier} AS {NOTIONAL_TYPE}) + CAST({total} % 1 * {multiplier} AS {NOTIONAL_TYPE})"
    return f"if(copies = 1, CAST({total} AS {TOTAL_NOTIONAL_TYPE}), {product})"


VIEW_QUERIES = {
    "stg_users": """
        SELECT user_id, trim(name) AS name, lower(trim(email)) AS email, upper(trim(country)) AS country,
            lower(trim(account_type)) AS account_type, lower(trim(risk_profile)) AS risk_profile, created_at
        FROM {raw_users} WHERE user_id IS NOT NULL""",
    "stg_instruments": """
        SELECT instrument_id, upper(trim(symbol)) AS symbol, trim(name) AS instrument_name,
            lower(trim(instrument_type)) AS instrument_type, upper(trim(currency)) AS currency
        FROM {raw_instruments} WHERE instrument_id IS NOT NULL""",
    "stg_trades": """
        SELECT trade_id, user_id, instrument_id, lower(trim(trade_type)) AS trade_type, quantity, price,
            quantity * price AS notional_value, trade_timestamp AS traded_at, lower(trim(status)) AS status
        FROM {raw_trades} WHERE trade_id IS NOT NULL""",
    "stg_transactions": """
        SELECT transaction_id, user_id, nullif(trim(trade_id), '') AS trade_id, amount, fee,
            lower(trim(transaction_type)) AS transaction_type, transaction_timestamp AS transacted_at
        FROM {raw_transactions} WHERE transaction_id IS NOT NULL""",
    "stg_risk_events": """
        SELECT event_id, user_id, nullif(trim(trade_id), '') AS trade_id, lower(trim(event_type)) AS event_type,
            lower(trim(severity)) AS severity, event_timestamp AS event_occurred_at, trim(description) AS description
        FROM {raw_risk_events} WHERE event_id IS NOT NULL""",
    "int_trading_volume": f"""
        WITH totals AS (
            SELECT to_date(traded_at) AS trade_date, instrument_id, count(*) AS fills,
                count_if(trade_type = 'buy') AS buys, count_if(trade_type = 'sell') AS sells, sum(quantity) AS units,
                sum(if(trade_type = 'buy', quantity, 0)) AS bought, sum(if(trade_type = 'sell', quantity, 0)) AS sold,
                sum(notional_value) AS notional, try_divide(double(sum(price)), count(price)) AS avg_price,
                min(price) AS min_price, max(price) AS max_price
            FROM {{stg_trades}} WHERE status = 'filled' GROUP BY ALL
        ), listings AS (
            SELECT *, count(*) AS copies FROM {{stg_instruments}} GROUP BY ALL
        )
        SELECT trade_date, listings.* EXCEPT (copies),
            fills * copies AS total_trades, buys * copies AS buy_count, sells * copies AS sell_count,
            CAST({_exact_multiple_sql("units")} AS {TOTAL_QUANTITY_TYPE}) AS total_quantity,
            CAST({_exact_multiple_sql("bought")} AS {TOTAL_QUANTITY_TYPE}) AS bought_quantity,
            CAST({_exact_multiple_sql("sold")} AS {TOTAL_QUANTITY_TYPE}) AS sold_quantity,
            {_exact_multiple_sql("notional")} AS total_notional, avg_price, min_price, max_price
        FROM totals JOIN listings ON totals.instrument_id = listings.instrument_id""",
    "int_customer_activity": f"""
        WITH fills AS (
            SELECT * FROM {{stg_trades}} WHERE status = 'filled'
        ), totals AS (
            SELECT user_id, count_if(trade_type = 'buy') AS buys, count_if(trade_type = 'sell') AS sells,
                sum(notional_value) AS notional, count(notional_value) AS priced,
                sum(if(trade_type = 'buy', notional_value, 0)) AS bought,
                sum(if(trade_type = 'sell', notional_value, 0)) AS sold,
                min(traded_at) AS first_trade_at, max(traded_at) AS last_trade_at
            FROM fills GROUP BY ALL
        ), ids AS (
            SELECT DISTINCT user_id, stack(2, true, trade_id, false, instrument_id) AS (is_trade, id) FROM fills
        ), variety AS (
            SELECT user_id, count_if(is_trade) AS trades, count_if(NOT is_trade) AS instruments
            FROM ids WHERE id IS NOT NULL GROUP BY ALL
        ), cash AS (
            SELECT user_id, sum(fee) AS fees, sum(if(transaction_type = 'deposit', amount, 0)) AS deposits,
                count_if(transaction_type = 'trade_settlement') AS settlements
            FROM {{stg_transactions}} GROUP BY ALL
        ), profiles AS (
            SELECT * EXCEPT (created_at), count(*) AS copies FROM {{stg_users}} GROUP BY ALL
        )
        SELECT profiles.* EXCEPT (copies), coalesce(trades, 0) AS total_trades, buys * copies AS total_buys,
            sells * copies AS total_sells, coalesce(instruments, 0) AS distinct_instruments,
            {_exact_multiple_sql("notional")} AS total_notional,
            {_exact_multiple_sql("bought")} AS total_bought_value,
            {_exact_multiple_sql("sold")} AS total_sold_value,
            try_divide(double(total_notional), priced * copies) AS avg_trade_size, first_trade_at, last_trade_at,
            CAST(coalesce(fees, 0) AS {MONEY_TYPE}) AS total_fees_paid,
            CAST(coalesce(deposits, 0) AS {MONEY_TYPE}) AS total_deposits, coalesce(settlements, 0) AS total_settlements,
            CAST(total_sold_value AS {NOTIONAL_TYPE}) - CAST(total_bought_value AS {NOTIONAL_TYPE}) AS net_pnl_estimate,
            datediff(to_date(last_trade_at), to_date(first_trade_at)) AS trading_days_span
        FROM totals LEFT JOIN variety USING (user_id) LEFT JOIN cash USING (user_id)
        JOIN profiles ON profiles.user_id = totals.user_id""",
}
