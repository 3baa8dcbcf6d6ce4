"""Daily trading volume per instrument."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, to_date

from fillbook.functions.money import (
    TOTAL_QUANTITY_TYPE,
    exact_multiply,
    safe_divide,
    sum_where,
)

INSTRUMENT_COLUMNS = [
    "instrument_id",
    "symbol",
    "instrument_name",
    "instrument_type",
    "currency",
]


def trading_volume(fills: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return fill counts, quantities, notional and price range per day and instrument.

    Fills for unknown instruments are dropped, and a duplicated instrument row double-counts its fills.
    Fills with a null timestamp are grouped under a null date. The mean price is not weighted by quantity.
    """
    return join_instrument_details(aggregate_daily_totals(fills), instruments)


def aggregate_daily_totals(fills: DataFrame) -> DataFrame:
    """Aggregate fills per day and instrument id. Supports batch and streaming input."""
    is_buy = col("trade_type") == "buy"
    is_sell = col("trade_type") == "sell"
    return fills.groupBy(to_date("traded_at").alias("trade_date"), "instrument_id").agg(
        count("*").alias("total_trades"),
        count_if(is_buy).alias("buy_count"),
        count_if(is_sell).alias("sell_count"),
        F.sum("quantity").alias("total_quantity"),
        sum_where("quantity", is_buy).alias("bought_quantity"),
        sum_where("quantity", is_sell).alias("sold_quantity"),
        F.sum("notional_value").alias("total_notional"),
        safe_divide(F.sum("price"), count("price")).alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def join_instrument_details(totals: DataFrame, instruments: DataFrame) -> DataFrame:
    """Join instrument details to the output of :func:`aggregate_daily_totals`.

    Aggregating first avoids joining individual fills. Identical instrument rows are deduplicated and
    the totals are multiplied by their count, which matches the result of joining before aggregating.
    """
    duplicate_count = col("copies")
    distinct_instruments = instruments.groupBy(*INSTRUMENT_COLUMNS).agg(
        count("*").alias("copies")
    )
    return totals.join(distinct_instruments, "instrument_id").select(
        "trade_date",
        *INSTRUMENT_COLUMNS,
        *(
            (col(name) * duplicate_count).alias(name)
            for name in ("total_trades", "buy_count", "sell_count")
        ),
        *(
            exact_multiply(col(name), duplicate_count)
            .cast(TOTAL_QUANTITY_TYPE)
            .alias(name)
            for name in ("total_quantity", "bought_quantity", "sold_quantity")
        ),
        exact_multiply(col("total_notional"), duplicate_count).alias("total_notional"),
        "avg_price",
        "min_price",
        "max_price",
    )


def aggregate_symbol_volume(daily_volume: DataFrame) -> DataFrame:
    """Aggregate all-time totals per symbol and instrument type. ``avg_price`` is the mean of the daily mean prices."""
    return daily_volume.groupBy("symbol", "instrument_type").agg(
        F.sum("total_trades").alias("total_trades"),
        F.sum("total_notional").alias("total_notional"),
        avg("avg_price").alias("avg_price"),
    )
