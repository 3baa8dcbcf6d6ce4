"""Positions and P&L per account and instrument. Fees are ignored and currencies are not converted."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, least, lit, when

from fillbook.functions.money import (
    TOTAL_QUANTITY_TYPE,
    exact_subtract,
    exact_notional,
    round_money,
)
from fillbook.markets.prices import get_last_prices, priced_fills
from fillbook.operators.joins import lookup
from fillbook.operators.running import with_running_aggregates
from fillbook.schemas import QUANTITY_TYPE

POSITION_KEY_COLUMNS = ["user_id", "instrument_id"]

# Precision is low enough that subtracting summed quantities does not lose decimal scale.
_SUMMED_QUANTITY_TYPE = "decimal(32,8)"


def open_positions(fills: DataFrame) -> DataFrame:
    """Return non-zero net positions valued at the instrument's last traded price. Negative quantities are shorts."""
    positions = (
        filter_position_fills(fills)
        .groupBy(POSITION_KEY_COLUMNS)
        .agg(
            F.sum(signed_amount(col("quantity"))).alias("net_quantity"),
            F.sum(signed_amount(col("notional_value"))).alias("net_cost"),
        )
    )
    priced = lookup(
        positions.filter(col("net_quantity") != 0),
        get_last_prices(fills),
        "instrument_id",
    )
    valued = priced.withColumn(
        "market_value", exact_notional(col("net_quantity"), col("last_price"))
    )
    return valued.select(
        *POSITION_KEY_COLUMNS,
        col("net_quantity").cast(TOTAL_QUANTITY_TYPE),
        "last_price",
        round_money("net_cost").alias("net_cost"),
        round_money("market_value").alias("market_value"),
        round_money(exact_subtract(col("market_value"), col("net_cost"))).alias(
            "total_pnl"
        ),
    )


def compute_fifo_realized_pnl(fills: DataFrame) -> DataFrame:
    """Compute realized P&L and the remaining open position using FIFO matching.

    Avoids pairing individual lots. The matched units are the first M on each side, where M is the
    smaller of the buy and sell totals, so a cumulative sum determines each fill's matched quantity.
    """
    is_buy = col("trade_type") == "buy"
    quantity = col("quantity")
    price = col("price")
    buy_qty = when(is_buy, quantity).otherwise(0)
    sell_qty = when(is_buy, 0).otherwise(quantity)
    sort_columns = ["traded_at", "trade_id", "price", "quantity", "trade_type"]
    lots = with_running_aggregates(
        filter_position_fills(fills).select(*POSITION_KEY_COLUMNS, *sort_columns),
        POSITION_KEY_COLUMNS,
        sort_columns,
        sums={"bought_through": buy_qty, "sold_through": sell_qty},
        totals={"all_bought": buy_qty, "all_sold": sell_qty},
    )
    running_qty = (
        when(is_buy, col("bought_through"))
        .otherwise(col("sold_through"))
        .cast(_SUMMED_QUANTITY_TYPE)
    )
    qty_to_match = least("all_bought", "all_sold").cast(_SUMMED_QUANTITY_TYPE) - (
        running_qty - quantity
    )
    matched_qty = col("matched")
    lots = lots.withColumn(
        "matched", greatest(least(qty_to_match, quantity), lit(0)).cast(QUANTITY_TYPE)
    )
    return lots.groupBy(POSITION_KEY_COLUMNS).agg(
        F.sum(when(is_buy, matched_qty).otherwise(0))
        .cast(TOTAL_QUANTITY_TYPE)
        .alias("matched_quantity"),
        round_money(-F.sum(signed_amount(matched_qty * price))).alias("realized_pnl"),
        F.sum(signed_amount(quantity)).cast(TOTAL_QUANTITY_TYPE).alias("open_quantity"),
        round_money(F.sum(signed_amount((quantity - matched_qty) * price))).alias(
            "open_cost"
        ),
    )


def filter_position_fills(fills: DataFrame) -> DataFrame:
    """Return priced buy and sell fills with a non-null ``user_id``."""
    return priced_fills(fills).filter(
        isnotnull("user_id") & col("trade_type").isin("buy", "sell")
    )


def signed_amount(amount: Column) -> Column:
    """Return ``amount`` for buys and ``-amount`` for sells."""
    return when(col("trade_type") == "buy", amount).otherwise(-amount)
